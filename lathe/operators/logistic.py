"""Binary logistic regression without intercept or penalty, fitted on compressed rows.

The model maximises ``sum(y log s + (1 - y) log(1 - s))`` with
``s = 1 / (1 + exp(-w.x))`` and predicts 1 when ``w.x > 0``.

Low-cardinality features (ordinal codes, say) repeat the same (x, y) pairs
many times. The fit first aggregates the examples to distinct (x, y) with a
count; the weighted likelihood of that table is the same function of ``w``.
Each Newton step is then one aggregation of the table to the likelihood, its
gradient and its Hessian, so the driver holds d x d numbers however many
distinct rows there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 100
TOLERANCE = 1e-10


def compress(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Distinct (features, label) rows with their count ``w``."""
    return df.groupBy(*features, label).agg(F.count(F.lit(1)).cast("double").alias("w"))


def _derivatives(table: DataFrame, features: list[str], label: str, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and negated Hessian at ``beta``."""
    m, y, w = F.col("_m"), F.col(label), F.col("w")
    p = probability(m)
    gain = y * m - F.greatest(m, F.lit(0.0)) - F.log1p(F.exp(-F.abs(m)))
    pairs = [(i, j) for i in range(len(features)) for j in range(i, len(features))]
    sums = [F.sum(w * gain), *[F.sum(w * (y - p) * F.col(f)) for f in features]]
    sums += [F.sum(w * p * (1 - p) * F.col(features[i]) * F.col(features[j])) for i, j in pairs]
    # The weights come as a one-row table, so that every step runs the same compiled code.
    names = [f"_w{i}" for i in range(len(features))]
    row = ", ".join(f":{n}" for n in names)
    weights = table.sparkSession.sql(f"SELECT * FROM VALUES ({row}) AS t({', '.join(names)})", args=dict(zip(names, map(float, beta))))
    m = sum((F.col(n) * F.col(f) for n, f in zip(names, features)), F.lit(0.0))
    found = [v or 0.0 for v in table.crossJoin(F.broadcast(weights)).withColumn("_m", m).agg(*sums).first()]
    hessian = np.zeros((len(features), len(features)))
    for (i, j), v in zip(pairs, found[1 + len(features) :]):
        hessian[i, j] = hessian[j, i] = v
    return found[0], np.array(found[1 : 1 + len(features)]), hessian


def fit_logistic(df: DataFrame, features: list[str], label: str) -> np.ndarray:
    """Weights of the no-intercept, unpenalised logistic model.

    Raises where the steps do not settle, as when the classes can be separated
    without error and the weights grow without bound.
    """
    table = compress(df, features, label).persist()
    try:
        beta = np.zeros(len(features))
        value, gradient, hessian = _derivatives(table, features, label, beta)
        for _ in range(MAX_STEPS):
            step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
            if np.max(np.abs(step)) <= TOLERANCE * max(1.0, np.max(np.abs(beta))):
                return beta + step
            following = _derivatives(table, features, label, beta + step)
            while following[0] < value - 1e-12 * abs(value):  # too far: go half the way
                step = step / 2
                following = _derivatives(table, features, label, beta + step)
            beta, (value, gradient, hessian) = beta + step, following
    finally:
        table.unpersist()
    raise ValueError(f"the logistic fit did not settle in {MAX_STEPS} steps")


def margin(features: list[str], weights: np.ndarray) -> Column:
    out = F.lit(0.0)
    for f, w in zip(features, weights):
        out = out + F.lit(float(w)) * F.col(f)
    return out


def probability(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def predicted_class(m: Column) -> Column:
    return F.when(m > 0, F.lit(1.0)).otherwise(F.lit(0.0))
