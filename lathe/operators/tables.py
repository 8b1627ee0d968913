"""Writing job tables: typed outputs, quarantine tables and merged targets.

Tables are Parquet folders on whatever file system the path names (local,
HDFS, S3, ...); folder listing goes through Hadoop's FileSystem API rather than
the local OS, so the same code works on a cluster.

``UpsertTable`` is a keyed target: a change log plus a base snapshot. Each batch
writes only its own resolved rows, reads merge the base with newer changes, and
the log is folded into a new base every few batches, so a batch costs work in
proportion to its size. Rows are resolved with an idempotent, order-independent
rule (a max per key), so re-applying rows already merged changes nothing.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back.

    Jobs that make several passes over a derived table (a dictionary pass,
    then a fit, then scoring) read it from this columnar copy instead of
    recomputing it from the raw input each time; it also cuts the lineage, so
    a lost executor re-reads the table rather than re-running the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class UpsertTable:
    """A keyed table fed by batches: ``<path>/changes`` plus ``<path>/base``.

    ``resolve`` reduces rows to one per key (a max per key); it must be
    idempotent and order-independent. ``changes/batch=<id>`` holds each
    batch's resolved rows; ``base/upto=<id>`` holds the resolved table of all
    batches up to ``id``. Folders that this object wrote are deleted once two
    newer bases have made them needless, so a read begun before the last
    compaction still finds its files.
    """

    def __init__(self, spark: SparkSession, path: str, resolve: Callable[[DataFrame], DataFrame], compact_every: int = 16):
        self.spark, self.path, self.resolve, self.compact_every = spark, path, resolve, compact_every
        #: Folders written by this object, each with the base id that replaces it.
        self.written: dict[str, int] = {}

    def _complete(self, kind: str) -> dict[int, str]:
        """Completely written folders of ``kind`` ('base' or 'changes') by id, ascending."""
        folders = {int(name.split("=", 1)[1]): f"{self.path}/{kind}/{name}" for name in list_dirs(self.spark, f"{self.path}/{kind}") if "=" in name}
        return {i: f for i, f in sorted(folders.items()) if path_exists(self.spark, f"{f}/_SUCCESS")}

    def next_batch(self) -> int:
        """The id after the highest batch written so far (0 for a new table)."""
        return max([*self._complete("changes"), *self._complete("base")], default=-1) + 1

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        folder = f"{self.path}/changes/batch={batch_id:010d}"
        self.resolve(rows).write.mode("overwrite").parquet(folder)
        self.written[folder] = batch_id
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def read(self, keys: DataFrame | None = None) -> DataFrame | None:
        """The current table: base merged with the changes written after it.

        With ``keys`` (distinct rows of the key columns), only their rows are
        read, and only those are merged.
        """
        bases = self._complete("base")
        upto = max(bases, default=-1)
        folders = [*[bases[upto] for _ in bases][:1], *[f for i, f in self._complete("changes").items() if i > upto]]
        if not folders:
            return None
        rows = self.spark.read.parquet(*folders)
        if keys is not None:
            wanted = keys.toDF(*[f"_{c}" for c in keys.columns])
            same = [rows[c].eqNullSafe(wanted[f"_{c}"]) for c in keys.columns]
            rows = rows.join(wanted, same, "left_semi")
        return rows if len(folders) == 1 else self.resolve(rows)

    def compact(self, upto: int) -> None:
        """Fold every change up to batch ``upto`` into a new base; a complete base stays as it is."""
        bases = self._complete("base")
        if upto in bases or (current := self.read()) is None:
            return
        folder = f"{self.path}/base/upto={upto:010d}"
        current.write.mode("overwrite").parquet(folder)
        before = max(bases, default=-1)
        for old in [f for f, replaced_by in self.written.items() if replaced_by <= before]:
            fs, path = _fs(self.spark, old)
            fs.delete(path, True)
            del self.written[old]
        self.written[folder] = upto + 1


def write_by_status(spark: SparkSession, df: DataFrame, good: Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` once, partitioned by ``status`` ('good' where ``good`` holds,
    else 'rejected'), and return readers of the two partitions.

    One scan of the input serves both the typed table and its quarantine.
    """
    rows = df.withColumn("status", F.when(good, F.lit("good")).otherwise(F.lit("rejected")))
    rows.write.mode("overwrite").partitionBy("status").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)  # no row, no file to take the schema from
    return stored.where(F.col("status") == "good").drop("status"), stored.where(F.col("status") == "rejected").drop("status")
