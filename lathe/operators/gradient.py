"""Least squares by fixed-step full-batch gradient descent on one-hot features.

Features are one-hot blocks (a sparse slot list per row) followed by a few
raw measures; there is no intercept, scaling or penalty. From ``w = 0``, for
``t = 1..T``::

    w <- w - (step / sqrt(t)) * mean((w.x - y) x)

stopping after the first step with ``|w_new - w| < tol * max(|w_new|, 1)``.

The loss is quadratic, so the gradient is ``(G w - b) / n`` with the Gram
matrix ``G = X'X`` and ``b = X'y``. Both are computed in a single distributed
pass: rows are first aggregated by their slot pattern (a partial aggregation
bounded by the number of category combinations, however many rows there are),
then the compressed rows are expanded into Gram entries and summed. The
iterations then run on the small ``width x width`` matrix, so the job reads
the data once instead of once per iteration, and it gives the same recurrence
(including divergence, when the steps are too large for the features).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class GramStats:
    gram: np.ndarray  # X'X
    xty: np.ndarray  # X'y
    yty: float
    n: int


def gram_stats(examples: DataFrame, slots: str, measures: list[str], label: str, cat_width: int) -> GramStats:
    """X'X, X'y, y'y and n for x = [one-hot(slots), measures], in one pass."""
    m = len(measures)
    width = cat_width + m
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(label).alias("sy"), F.sum(F.col(label) ** 2).alias("syy")]
    for i, a in enumerate(measures):
        aggs.append(F.sum(a).alias(f"s{i}"))
        aggs.append(F.sum(F.col(a) * F.col(label)).alias(f"sy{i}"))
        for j in range(i, m):
            aggs.append(F.sum(F.col(a) * F.col(measures[j])).alias(f"s{i}_{j}"))
    compressed = examples.groupBy(slots).agg(*aggs)

    def entry(i, j, v):
        return F.named_struct(F.lit("i"), i.cast("int"), F.lit("j"), j.cast("int"), F.lit("v"), v.cast("double"))

    s = F.col(slots)
    parts = [F.flatten(F.transform(s, lambda a: F.transform(s, lambda b: entry(a, b, F.col("n")))))]
    def slot_with_measure(i: int, slot_first: bool):
        col_i, total = F.lit(cat_width + i), F.col(f"s{i}")
        if slot_first:
            return F.transform(s, lambda a: entry(a, col_i, total))
        return F.transform(s, lambda a: entry(col_i, a, total))

    for i in range(m):
        col_i = F.lit(cat_width + i)
        parts.append(slot_with_measure(i, True))
        parts.append(slot_with_measure(i, False))
        for j in range(i, m):
            col_j = F.lit(cat_width + j)
            parts.append(F.array(entry(col_i, col_j, F.col(f"s{i}_{j}"))))
            if j != i:
                parts.append(F.array(entry(col_j, col_i, F.col(f"s{i}_{j}"))))
    # X'y entries use j = -1; n and y'y use i = -1 and i = -2.
    parts.append(F.transform(s, lambda a: entry(a, F.lit(-1), F.col("sy"))))
    for i in range(m):
        parts.append(F.array(entry(F.lit(cat_width + i), F.lit(-1), F.col(f"sy{i}"))))
    parts.append(F.array(entry(F.lit(-1), F.lit(-1), F.col("n")), entry(F.lit(-2), F.lit(-2), F.col("syy"))))
    entries = compressed.select(F.inline(F.concat(*parts))).groupBy("i", "j").agg(F.sum("v").alias("v"))

    gram = np.zeros((width, width))
    xty = np.zeros(width)
    n, yty = 0, 0.0
    for r in entries.collect():  # at most width * (width + 1) + 2 rows
        if r["i"] == -1:
            n = int(r["v"])
        elif r["i"] == -2:
            yty = float(r["v"])
        elif r["j"] < 0:
            xty[r["i"]] = r["v"]
        else:
            gram[r["i"], r["j"]] = r["v"]
    return GramStats(gram, xty, yty, n)


@dataclass
class DescentStep:
    t: int
    step_size: float
    mse: float
    weight_norm: float
    delta_norm: float


def gradient_descent(stats: GramStats, iterations: int = 20, step: float = 0.5, tol: float = 0.001):
    """Run the recurrence on the Gram statistics; return (weights, steps taken)."""
    if stats.n == 0:
        raise ValueError("no examples")
    w = np.zeros(stats.gram.shape[0])
    trace: list[DescentStep] = []
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(1, iterations + 1):
            size = step / np.sqrt(t)
            grad = (stats.gram @ w - stats.xty) / stats.n
            w_new = w - size * grad
            delta = float(np.linalg.norm(w_new - w))
            norm = float(np.linalg.norm(w_new))
            mse = float((w_new @ stats.gram @ w_new - 2.0 * w_new @ stats.xty + stats.yty) / stats.n)
            trace.append(DescentStep(t, float(size), mse, norm, delta))
            w = w_new
            if delta < tol * max(norm, 1.0):
                break
    return w, trace


def predict_slots(df: DataFrame, weights: np.ndarray, slots: str, measures: list[str], cat_width: int):
    """w.x for one-hot slots plus measures, with the weights as literals."""
    wlit = F.array(*[F.lit(float(x)) for x in weights[:cat_width]])
    hot = F.aggregate(
        F.transform(F.col(slots), lambda s: F.element_at(wlit, s + 1)), F.lit(0.0), lambda acc, x: acc + x
    )
    dot = hot
    for i, mcol in enumerate(measures):
        dot = dot + F.lit(float(weights[cat_width + i])) * F.col(mcol)
    return dot
