"""Elastic-net linear regression fitted from one pass of covariance moments.

The model minimises, over n examples with population standard deviations
``s_j`` of the features and ``s_y`` of the label::

    sum((y - b - w.x)^2) / (2n) + L*a*sum_j(s_j*|w_j|) + L*(1-a)/(2*s_y)*sum_j(s_j^2*w_j^2)

which is Spark ML's ``LinearRegression`` objective with standardisation and
an intercept. A feature with ``s_j = 0`` gets ``w_j = 0``; with ``s_y = 0``
all weights are 0 and ``b`` is the mean label.

Fitting needs only the means, the feature covariances and the feature-label
covariances. These come from one aggregation of plain sums and sums of
products (merged map-side), optionally per group, so a fit reads the data
once whatever the number of solver rounds, and a group holding a large share
of the rows costs no more than its partial sums. The exact minimiser is
then found on the standardised problem, a small dense one (features x
features): cyclic coordinate descent finds the signs of the weights, and a
linear system the weights. Per-group fits run that solve in tasks over the
moments table, one row per group and many rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LinearModel:
    intercept: float
    coefficients: np.ndarray
    features: list[str]

    def predict(self) -> Column:
        """b + w.x as a column expression with literal weights."""
        out = F.lit(self.intercept)
        for name, w in zip(self.features, self.coefficients):
            out = out + F.lit(float(w)) * F.col(name).cast("double")
        return out

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + [
            (f, float(w)) for f, w in zip(self.features, self.coefficients)
        ]


def moment_aggregates(features: list[str], label: str) -> list[Column]:
    """Plain sums giving n, means and (co)variances: one buffer slot each.

    Like Spark ML's normal-equation solver, covariances are derived from raw
    sums of products, which aggregate several times faster than
    ``covar_pop`` and merge map-side.
    """
    x = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    for j, xj in enumerate(x):
        aggs.append(F.sum(xj).alias(f"s_{j}"))
        aggs.append(F.sum(xj * y).alias(f"sxy_{j}"))
        for k in range(j, len(x)):
            aggs.append(F.sum(xj * x[k]).alias(f"sxx_{j}_{k}"))
    return aggs


def moments(df: DataFrame, features: list[str], label: str, group_cols: list[str] | None = None) -> DataFrame:
    """One row of sums (per group, when ``group_cols`` is given)."""
    aggs = moment_aggregates(features, label)
    return df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)


# A variance below this share of the mean square is rounding noise: the
# column is treated as constant.
_CONSTANT_RTOL = 1e-10


def _exact_weights(corr: np.ndarray, r: np.ndarray, v: np.ndarray, l1: float, l2: float) -> np.ndarray | None:
    """The minimiser, if its weights have the signs of ``v``; else None.

    With the signs known, the weights solve a linear system. Correlated features
    settle their signs long before coordinate descent settles their weights.
    """
    on = v != 0.0
    signs, out = np.sign(v[on]), np.zeros_like(v)
    out[on] = np.linalg.solve(corr[np.ix_(on, on)] + l2 * np.eye(signs.size), r[on] - l1 * signs)
    rest = np.abs(r - corr @ out)[~on]
    return out if (np.sign(out[on]) == signs).all() and (rest <= l1).all() else None


def solve_elastic_net(
    stats: dict,
    p: int,
    reg: float,
    alpha: float,
    tol: float = 1e-13,
    max_sweeps: int = 1_000_000,
) -> tuple[float, np.ndarray]:
    """Exact minimiser from a row of sums; returns (intercept, weights)."""
    n = int(stats["n"] or 0)
    if n == 0:
        raise ValueError("no examples")
    mean_y = float(stats["sy"]) / n
    sq_y = float(stats["syy"]) / n
    mean = np.array([float(stats[f"s_{j}"]) / n for j in range(p)])
    second = np.zeros((p, p))
    for j in range(p):
        for k in range(j, p):
            second[j, k] = second[k, j] = float(stats[f"sxx_{j}_{k}"]) / n
    cov = second - np.outer(mean, mean)
    cxy = np.array([float(stats[f"sxy_{j}"]) / n for j in range(p)]) - mean * mean_y
    var = np.diag(cov).copy()
    var[var <= _CONSTANT_RTOL * np.diag(second)] = 0.0
    var_y = sq_y - mean_y * mean_y
    if var_y <= _CONSTANT_RTOL * sq_y:
        var_y = 0.0
    sd = np.sqrt(var)
    w = np.zeros(p)
    sd_y = np.sqrt(var_y)
    if sd_y == 0.0:
        return mean_y, w
    active = np.where(sd > 0.0)[0]
    if active.size:
        s = sd[active]
        corr = cov[np.ix_(active, active)] / np.outer(s, s)
        np.fill_diagonal(corr, 1.0)
        r = cxy[active] / s
        l1 = reg * alpha
        l2 = reg * (1.0 - alpha) / sd_y
        v = np.zeros(active.size)
        scale = max(np.abs(r).max(), 1e-300)
        for sweep in range(1, max_sweeps + 1):
            largest = 0.0
            for j in range(active.size):
                rho = r[j] - corr[j] @ v + v[j]
                new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (1.0 + l2)
                largest = max(largest, abs(new - v[j]))
                v[j] = new
            if largest <= tol * scale:
                break
            if sweep % 10 == 0 and l2 > 0.0 and (exact := _exact_weights(corr, r, v, l1, l2)) is not None:
                v = exact
                break
        else:
            raise RuntimeError(f"the elastic net did not converge in {max_sweeps} sweeps")
        w[active] = v / s
    return float(mean_y - w @ mean), w


def fit_elastic_net(
    df: DataFrame, features: list[str], label: str, reg: float = 0.3, alpha: float = 0.8
) -> LinearModel:
    stats = moments(df, features, label).first().asDict()
    b, w = solve_elastic_net(stats, len(features), reg, alpha)
    return LinearModel(b, w, list(features))


def fit_elastic_net_path(
    df: DataFrame, features: list[str], label: str, regs: list[float], alpha: float = 0.8
) -> list[tuple[float, LinearModel]]:
    """Fits for several penalty strengths from one moments pass."""
    stats = moments(df, features, label).first().asDict()
    out = []
    for reg in regs:
        b, w = solve_elastic_net(stats, len(features), reg, alpha)
        out.append((reg, LinearModel(b, w, list(features))))
    return out


def fit_elastic_net_by_group(
    df: DataFrame,
    group_cols: list[str],
    features: list[str],
    label: str,
    reg: float = 0.3,
    alpha: float = 0.8,
) -> DataFrame:
    """One model per group: (group cols..., n_records, term, coefficient)."""
    return solve_by_group(moments(df, features, label, group_cols), group_cols, features, reg, alpha)


def solve_by_group(stats: DataFrame, group_cols: list[str], features: list[str], reg: float = 0.3, alpha: float = 0.8) -> DataFrame:
    """One model per row of sums, as ``moments`` gives them for groups."""
    p = len(features)
    terms = ["intercept"] + list(features)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for rec in batch.to_pylist():
                b, w = solve_elastic_net(rec, p, reg, alpha)
                for term, value in zip(terms, [b, *w]):
                    rows.append({**{g: rec[g] for g in group_cols}, "n_records": rec["n"], "term": term, "coefficient": float(value)})
            fields = [*[batch.schema.field(g) for g in group_cols], ("n_records", pa.int64()), ("term", pa.string()), ("coefficient", pa.float64())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    key_types = ", ".join(f"{g} {dict(stats.dtypes)[g]}" for g in group_cols)
    return stats.mapInArrow(solve, f"{key_types}, n_records bigint, term string, coefficient double")


def backtest(df: DataFrame, period: str, features: list[str], label: str, reg: float = 0.3, alpha: float = 0.8) -> DataFrame:
    """Errors in each period of a model fitted on all earlier periods.

    Columns: ``period``, n_train, n_test, mean_label, mean_prediction, rmse and
    mae; the first period has nothing to learn from and no row. Sums are taken
    once per period, and their running totals give every fit, so the data are
    read twice however many periods there are. One row of sums per period
    reaches the driver.
    """
    sums = sorted((r.asDict() for r in moments(df.where(F.col(period).isNotNull()), features, label, [period]).collect()), key=lambda r: r[period])
    models, total = [], None
    for row in sums:
        if total is not None:
            b, w = solve_elastic_net(total, len(features), reg, alpha)
            models.append((row[period], total["n"], float(b), [float(v) for v in w]))
        total = {k: v if total is None else total[k] + v for k, v in row.items() if k != period}
    kind = dict(df.dtypes)[period]
    fitted = df.sparkSession.createDataFrame(models, f"{period} {kind}, n_train bigint, _b double, _w array<double>")
    prediction = sum((F.col("_w")[j] * F.col(f).cast("double") for j, f in enumerate(features)), F.col("_b"))
    scored = df.join(F.broadcast(fitted), period).select(period, "n_train", F.col(label).cast("double").alias("y"), prediction.alias("p"))
    error = F.col("y") - F.col("p")
    return scored.groupBy(period, "n_train").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("y").alias("mean_label"),
        F.avg("p").alias("mean_prediction"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )
