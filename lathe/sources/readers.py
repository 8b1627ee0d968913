"""Readers for the raw inputs: Parquet tables, text folders and CSV folders.

Every reader uses a declared schema (never schema inference), so the column
types of a job do not depend on what a sample of the data looks like.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lathe.session import table_path


def spread(df: DataFrame) -> DataFrame:
    """Deal out a scan of fewer tasks than the session runs at a time.

    Spark makes as many scan tasks as it can run unless the input is small
    (under ``spark.sql.files.openCostInBytes`` for each), and then a single
    row group may hold all rows. Larger inputs are left as they are.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``, with a declared schema if given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return spread(reader.parquet(table_path(data_dir, name)))


def read_text(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read text files, one record per line feed.

    Only ``\\n`` ends a record, so a carriage return inside a line stays part
    of it; one trailing carriage return (a ``\\r\\n`` ending) is removed.
    Empty lines are kept as empty records. Files are split and read in
    parallel like any other Spark text source.
    """
    df = spark.read.option("lineSep", "\n").option("encoding", "UTF-8").text(path)
    return df.select(F.regexp_replace("value", "\r\\z", "").alias(column))


# CSV dialect: RFC 4180 quoting (quotes doubled inside quoted cells), cells may
# span lines, no trimming, an empty unquoted cell is null and "" is empty text.
# Spark turns both kinds of empty cell into null when they read as the same
# text, so a quoted "" is read as a marker first and mapped back to "". The
# marker is drawn anew in each process, so no cell can hold it.
_EMPTY_MARK = uuid.uuid4().hex
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def string_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_csv(spark: SparkSession, path: str, names: list[str] | None = None, n_columns: int | None = None) -> DataFrame:
    """Read header-less CSV files as all-string columns named by position.

    ``names`` gives the column names; otherwise columns are ``_c0``,
    ``_c1``, ... for ``n_columns`` columns.
    """
    if names is None:
        if n_columns is None:
            raise ValueError("give the column names or their number")
        names = [f"_c{i}" for i in range(n_columns)]
    return _restore_empty(_read_cells(spark, path, names, header=False))


def read_csv_with_header(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read CSV files whose first line names the columns; every value stays a string.

    The first line of each file is the header and is skipped; later rows equal
    to the header are data. ``names`` is the expected header, in order.
    """
    return _restore_empty(_read_cells(spark, path, names, header=True))


def _read_cells(spark: SparkSession, path: str, names: list[str], header: bool) -> DataFrame:
    """The cells of all files; a file larger than one scan task is split among several."""
    sizes = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(path).select("length")
    task_bytes = int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes")))
    if sizes.where(F.col("length") > task_bytes).isEmpty():  # lists the files without reading them
        options = {**CSV_OPTIONS, "header": str(header).lower(), "enforceSchema": "false"}
        return spark.read.options(**options).schema(string_schema(names)).csv(path)
    records = _split_records(spark, path, names if header else None)
    cells = F.from_csv("record", string_schema(names).simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), CSV_OPTIONS)
    return records.where("record <> ''").select(cells.alias("cells")).select("cells.*")


def _split_records(spark: SparkSession, path: str, header: list[str] | None) -> DataFrame:
    """(record) of CSV files read in splits, although quoted cells may span lines.

    A line begins a record if an even number of quotes stands before it in its
    file. Quotes are first counted per split; their running total tells which
    splits begin inside a cell. With that, each split finds its own records.
    Only what a split boundary cuts in two is put together afterwards.
    Quotes must stand in quoted cells alone, as the dialect demands.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    splits = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("start")) - F.col("quotes")
    inside = splits.withColumn("before", before).where(F.col("before") % 2 == 1).select(F.xxhash64("file", "start").alias("split"))
    cut = frozenset(r["split"] for r in inside.collect())  # 8 bytes for each split that begins inside a cell

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held, is_open, first, place = None, [], False, False, ()

        def out(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["record", "file", "start", "whole", "begins"])

        for b in batches:
            rows = []
            for value, file, start, key in zip(*(c.to_pylist() for c in b.columns)):
                if key != split:
                    if held:
                        rows.append(("\n".join(held), *place, False, begins))
                    split, held, place, is_open, first = key, [], (file, start), key in cut, start == 0
                    begins = not is_open
                held.append(value)
                is_open ^= value.count('"') % 2 == 1
                if not is_open:
                    record, held = "\n".join(held).removesuffix("\r"), []
                    if first and header is not None:
                        if next(csv.reader([record])) != header:
                            raise ValueError(f"the file's header is not {header}: {record[:200]}")
                    else:
                        rows.append((record, *place, begins, begins))
                    first, begins = False, True
            if rows:
                yield out(rows)
        if held:
            yield out([("\n".join(held), *place, False, begins)])

    found = lines.withColumn("split", F.xxhash64("file", "start")).mapInArrow(run, "record string, file long, start long, whole boolean, begins boolean")
    if not cut:
        return found.select("record")
    # At most two parts per split; a part that begins a record is followed by those that go on with it.
    in_file = Window.partitionBy("file").orderBy("start", "begins")
    parts = found.where("NOT whole").withColumn("number", F.sum(F.col("begins").cast("int")).over(in_file))
    parts = parts.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "begins", "record"))).alias("parts"))
    return found.where("whole").select("record").unionByName(parts.select(F.array_join("parts.record", "\n").alias("record")))


def rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename all columns by position; the number of names must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)
