"""Shared helpers: stored intermediate tables, grouped Arrow maps, word counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lathe.session import fresh_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


class Scratch:
    """Tables that one run writes under ``spark.checkpoint.dir`` and reads again.

    A written table cuts the lineage on storage that all executors share, so
    work goes on from it when an executor is lost.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.made = spark, fresh_dir(spark, name), 0

    def path(self, name: str) -> str:
        """An unused path for a table of this run."""
        self.made += 1
        return f"{self.root}/{self.made:04d}-{name}"

    def store(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        """``df`` written as Parquet with the writer's ``options``, and read again."""
        path = self.path(name)
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Delete a table that ``store`` of this run made, once nothing reads it any more."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
            if f"{self.root.rsplit('/', 1)[1]}/" in folder:
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(conf).delete(path, True)


def map_sorted_groups(
    df: DataFrame,
    keys: list[str],
    fn: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray] | None],
    schema: str,
    order: tuple[str, ...] = (),
) -> DataFrame:
    """Apply ``fn`` to each group of rows with equal ``keys`` (whole numbers, no nulls).

    Rows are dealt by key and sorted by ``keys`` and ``order``; ``fn`` gets the
    group's columns as NumPy arrays and returns columns named as in ``schema``.
    Small groups share a batch, so thousands of them cost little more than one.
    """
    names = df.columns
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        done: list[dict[str, np.ndarray]] = []
        rows = 0

        def join(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
            return parts[0] if len(parts) == 1 else {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}

        def flush() -> pa.RecordBatch:
            cols = join(done)
            return pa.RecordBatch.from_arrays([pa.array(cols[f.name], type=f.type) for f in arrow], schema=arrow)

        def feed(group: dict[str, np.ndarray]) -> None:
            nonlocal rows
            out = fn(group)
            if out is not None and len(first := next(iter(out.values()))):
                done.append(out)
                rows += len(first)

        for batch in batches:
            if not batch.num_rows:
                continue
            cols = {n: batch.column(i).to_numpy(zero_copy_only=False) for i, n in enumerate(names)}
            new = np.zeros(batch.num_rows, bool)
            for k in keys:
                new[1:] |= cols[k][1:] != cols[k][:-1]
            new[0] = not held or any(held[-1][k][-1] != cols[k][0] for k in keys)
            cuts = np.flatnonzero(new)
            if len(cuts) and held:
                held.append({n: c[: cuts[0]] for n, c in cols.items()})
                feed(join(held))
                held = []
            elif not len(cuts):
                held.append(cols)
                continue
            for a, b in zip(cuts[:-1], cuts[1:]):
                feed({n: c[a:b] for n, c in cols.items()})
            held = [{n: c[cuts[-1] :] for n, c in cols.items()}]
            if rows >= 50_000:
                yield flush()
                done.clear()
                rows = 0
        if held:
            feed(join(held))
        if done:
            yield flush()

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """A 64-bit name for a row made from its id and text; rows repeated whole share it."""
    return F.xxhash64(docs[id_col], docs[text_col])


def as_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one, so that columns put beside them cannot clash with their names."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def take_rows(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row of ``docs`` for each row of ``wanted`` (``row_key``, ``repeats``: rows that share the key)."""
    rows = docs.select(as_row(docs), row_key(docs, id_col, text_col).alias("row_key"))
    kept = rows.join(wanted.select("row_key", "repeats"), "row_key")
    return kept.where("repeats = 1").unionByName(kept.where("repeats > 1").dropDuplicates(["row_key"])).select("row.*")
