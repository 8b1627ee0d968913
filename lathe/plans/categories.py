"""Jobs over three categorical string columns (table ``category_rows``).

Frequency indices are fitted on the whole table (distinct non-null values,
numbered by falling count, ties by code-point order) before any row is
indexed; a null value gets a null index and its row stays. Values are
compared exactly: case, spaces and Unicode spelling make different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators.dictionary import apply_index, frequency_index, melt_values
from lathe.operators.tables import materialize, write_table
from lathe.session import fresh_dir
from lathe.sources.readers import read_table, string_schema

TABLE = "category_rows"
COLUMNS = ["c1", "c2", "c3"]
INDEXED = ["c1", "c2"]
# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
APPROX_RSD = 0.01


def rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE, string_schema(COLUMNS))


def frequency_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(col, value, n, idx) for c1 and c2, numbered by falling frequency."""
    return frequency_index(rows(spark, data_dir), INDEXED, "col")


def index_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fit frequency indices of ``columns`` on ``df`` and append ``<col>_idx``.

    The dictionary is computed once, written under the checkpoint folder and
    read back for every lookup join.
    """
    spark = df.sparkSession
    dictionary = materialize(spark, frequency_index(df, columns, "col"), fresh_dir(spark, "frequency-index"))
    out = df
    for c in columns:
        out = apply_index(out, dictionary, c, f"{c}_idx", "col")
    return out


def index_first_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-stage result: c1, c2, c3 and c1_idx."""
    return index_columns(rows(spark, data_dir), ["c1"]).select(*COLUMNS, "c1_idx")


def index_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """c1, c2, c3 with frequency indices of c1 and c2 appended.

    The one-stage result (c1 indexed only) is written as a table beside it.
    Indices are fitted on the whole table before any row is indexed.
    """
    indexed = index_columns(rows(spark, data_dir), INDEXED).select(*COLUMNS, "c1_idx", "c2_idx")
    indexed = materialize(spark, indexed, fresh_dir(spark, "index-two-stages"))
    write_table(indexed.drop("c2_idx"), fresh_dir(spark, "index-one-stage"))
    return indexed


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog++, ~1 % error)."""
    melted = melt_values(rows(spark, data_dir), COLUMNS, "col")
    return melted.groupBy("col").agg(F.approx_count_distinct("value", APPROX_RSD).alias("approx_distinct"))
