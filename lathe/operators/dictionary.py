"""Category dictionaries: distinct values, text-ordered and frequency-ordered indices.

All dictionaries are built with one aggregation over the data (partial
aggregation first, so a very frequent value is collapsed on the map side and
never sent whole to one task). A dictionary has one row per distinct value,
so its size is bounded by the columns' cardinality, not by the row count.
A column's values are numbered by ranges: each partition numbers its own, and
adds the counts of the partitions before it.

Indices are applied with a join, which Spark broadcasts where the dictionary's
stored size allows it; otherwise adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.operators.tables import materialize
from lathe.session import fresh_dir

# Largest dictionary that is brought to the driver to build literal lookups.
DRIVER_DICTIONARY_LIMIT = 100_000


def melt_values(df: DataFrame, columns: list[str], name_col: str = "field", value_col: str = "value") -> DataFrame:
    """One row per input row and column: (column name, value as text)."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col)) for c in columns])
    return df.select(F.inline(pairs))


def distinct_values(df: DataFrame, columns: list[str], name_col: str = "field") -> DataFrame:
    """Distinct non-null values of several columns in one pass: (field, value)."""
    melted = melt_values(df, columns, name_col)
    return melted.where(F.col("value").isNotNull()).distinct()


def rank_within(df: DataFrame, group_col: str, order: list[Column], out_col: str) -> DataFrame:
    """Add ``out_col`` = 0, 1, ... within each group, by ``order`` (a total order).

    The input (a dictionary: one row per distinct value) is range-partitioned
    on (group, order) and stored once, so that every reader sees the same
    partitions. Rows are numbered within their partition and shifted by the
    counts of the partitions before it.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(F.col(group_col), *order).withColumn("_part", F.spark_partition_id())
    stored = materialize(spark, ranged, fresh_dir(spark, "ranked"))
    own = F.row_number().over(Window.partitionBy(group_col, "_part").orderBy(*order)) - 1
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy(group_col, "_part").count()
    offsets = offsets.select(group_col, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    numbered = stored.withColumn("_own", own).join(offsets, [group_col, "_part"])
    return numbered.withColumn(out_col, F.col("_offset") + F.col("_own")).select(*df.columns, out_col)


def text_order_index(values: DataFrame, name_col: str = "field") -> DataFrame:
    """Number each column's distinct values 0..k-1 in ascending text order.

    Text order is code-point order ('10' sorts before '2'). Adds ``idx`` (bigint).
    """
    ranked = rank_within(values, name_col, [F.col("value").asc()], "idx")
    return ranked.withColumn("idx", F.col("idx").cast("bigint"))


def value_counts(df: DataFrame, columns: list[str], name_col: str = "col") -> DataFrame:
    """Rows per (column, non-null value): (col, value, n)."""
    melted = melt_values(df, columns, name_col)
    return melted.where(F.col("value").isNotNull()).groupBy(name_col, "value").agg(F.count(F.lit(1)).alias("n"))


def frequency_index(df: DataFrame, columns: list[str], name_col: str = "col") -> DataFrame:
    """Frequency-ordered dictionary: (col, value, n, idx).

    Values are numbered 0, 1, ... (as doubles) by falling row count, ties by
    ascending code-point order; nulls are not values. Values are compared
    exactly, so case, spaces and Unicode spelling make different values.
    """
    counts = value_counts(df, columns, name_col)
    ranked = rank_within(counts, name_col, [F.col("n").desc(), F.col("value").asc()], "idx")
    return ranked.withColumn("idx", F.col("idx").cast("double")).select(name_col, "value", "n", "idx")


def apply_index(df: DataFrame, dictionary: DataFrame, column: str, out_col: str, name_col: str = "col") -> DataFrame:
    """Append ``out_col`` = the dictionary index of ``column``; null stays null.

    A value missing from the dictionary also gets null, so fit the dictionary
    on the same rows (or a superset) when every value must be indexed.
    """
    lookup = dictionary.where(F.col(name_col) == column).select(
        F.col("value").alias(f"_{out_col}_value"), F.col("idx").alias(out_col)
    )
    return df.join(lookup, df[column] == lookup[f"_{out_col}_value"], "left").drop(f"_{out_col}_value")


def collect_dictionary(dictionary: DataFrame, name_col: str = "field") -> dict[str, dict[str, int]]:
    """Bring a small dictionary to the driver as {field: {value: idx}}.

    Raises when the dictionary is larger than ``DRIVER_DICTIONARY_LIMIT``
    entries; such dictionaries are applied with :func:`apply_index` instead.
    """
    rows = dictionary.select(name_col, "value", "idx").limit(DRIVER_DICTIONARY_LIMIT + 1).collect()
    if len(rows) > DRIVER_DICTIONARY_LIMIT:
        raise ValueError("dictionary too large to use as a literal lookup")
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r[name_col], {})[r["value"]] = int(r["idx"])
    return out
