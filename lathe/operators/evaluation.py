"""Evaluation of predictions: weighted F1, accuracy, majority baseline, regression errors.

All metrics are computed from one small aggregation over the prediction
table (counts per (label, prediction) pair, or sums of errors), so scoring a
large table never moves rows, only per-class counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(label, prediction, n) for every pair that occurs."""
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def classification_summary(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, accuracy and support-weighted F1.

    weighted F1 = sum over true classes c of (n_c / n) * 2 TP_c / (n_c + P_c),
    with P_c the rows predicted c; classes that are only predicted add nothing.
    """
    pairs = confusion_counts(df, label, prediction)
    support = pairs.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("n_c"))
    predicted = pairs.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("p_c"))
    hits = pairs.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("c"), F.col("n").alias("tp"))
    per_class = (
        support.join(predicted, "c", "left").join(hits, "c", "left").fillna(0, subset=["p_c", "tp"])
    )
    total = F.sum("n_c")
    return per_class.agg(
        total.cast("bigint").alias("n"),
        (F.sum("tp") / total).cast("double").alias("accuracy"),
        F.sum((F.col("n_c") / F.lit(1.0)) * 2.0 * F.col("tp") / (F.col("n_c") + F.col("p_c"))).alias("_wsum"),
    ).select("n", "accuracy", (F.col("_wsum") / F.col("n")).alias("weighted_f1"))


def f1_from_counts(pairs: list[tuple[float, float, int]]) -> tuple[int, float, float]:
    """(n, accuracy, weighted F1) from (label, prediction, count) triples."""
    n = sum(c for _, _, c in pairs)
    if n == 0:
        return 0, 0.0, 0.0
    support: dict[float, int] = {}
    predicted: dict[float, int] = {}
    hits: dict[float, int] = {}
    for label, pred, c in pairs:
        support[label] = support.get(label, 0) + c
        predicted[pred] = predicted.get(pred, 0) + c
        if label == pred:
            hits[label] = hits.get(label, 0) + c
    f1 = sum((n_c / n) * 2.0 * hits.get(c, 0) / (n_c + predicted.get(c, 0)) for c, n_c in support.items())
    return n, sum(hits.values()) / n, f1


def confusion_list(df: DataFrame, label: str = "label", prediction: str = "prediction") -> list[tuple[float, float, int]]:
    """The confusion counts on the driver: one row per (label, prediction) pair that occurs."""
    return [(r["label"], r["prediction"], int(r["n"])) for r in confusion_counts(df, label, prediction).collect()]


def weighted_f1_value(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Weighted F1 from a single aggregation (classes squared rows reach the driver)."""
    return f1_from_counts(confusion_list(df, label, prediction))[2]


def majority_baseline(df: DataFrame, label: str) -> DataFrame:
    """Scores of always predicting the most frequent label (ties: smaller value)."""
    counts = df.groupBy(F.col(label).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n_c"))
    # max over (count, -value) picks the most frequent value, ties to the smaller one.
    best = F.max(F.struct(F.col("n_c"), (-F.col("value")).alias("neg")))
    row = counts.agg(best.alias("top"), F.sum("n_c").alias("n"))
    n_major = F.col("top.n_c")
    return row.select(
        (-F.col("top.neg")).alias("majority_value"),
        F.col("n").cast("bigint").alias("n"),
        (n_major / F.col("n")).alias("accuracy"),
        (n_major / F.col("n") * 2.0 * n_major / (n_major + F.col("n"))).alias("weighted_f1"),
    )


def regression_errors(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n, rmse, mae and r2 (against the mean label of these rows)."""
    err = F.col(label) - F.col(prediction)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        "n",
        F.sqrt("mse").alias("rmse"),
        "mae",
        (F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
    )
