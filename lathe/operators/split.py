"""Repeatable train/test splits and cross-validation folds.

``df.randomSplit`` draws per partition, so the same seed gives different
members after a repartition. Here a row's side is a pure function of the seed
and the row's key: ``u`` is the first 8 hex digits of ``md5("<seed>:<key>")``
read as a number and divided by 2^32, and a row trains when ``u < weight``.
The same value can be computed by any engine with md5, which makes the split
checkable outside Spark. Folds use the same construction with another salt,
so they are independent of the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_hash(seed: int | str, key_cols: list[str], salt: str = "") -> Column:
    """A uniform value in [0, 1) from the seed and the key columns."""
    parts = [F.lit(f"{salt}{seed}")] + [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def side_column(seed: int, key_cols: list[str], train_weight: float = 0.7) -> Column:
    return F.when(unit_hash(seed, key_cols) < F.lit(train_weight), F.lit("train")).otherwise(F.lit("test"))


def keyed_split(df: DataFrame, key_cols: list[str], seed: int = 11, train_weight: float = 0.7) -> DataFrame:
    """Add ``side`` ('train' / 'test') depending only on seed and key."""
    return df.withColumn("side", side_column(seed, key_cols, train_weight))


def content_key(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A key for rows without one: a hash of the listed (or all) columns.

    Exact copies share the key and so fall on the same side of a split.
    """
    cols = columns or df.columns
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def fold_column(seed: int, key_cols: list[str], k: int = 10) -> Column:
    """Fold number 0..k-1, unstratified, from a differently salted hash."""
    return F.least(F.floor(unit_hash(seed, key_cols, salt="fold:") * k), F.lit(k - 1)).cast("int")
