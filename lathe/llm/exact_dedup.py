"""Exact duplicate removal against a persistent index of text digests.

``DigestIndex`` is a table of one row per distinct text seen so far, bucketed
and sorted by digest. A batch of new documents is reduced to one row per
digest (map-side first, so a text repeated millions of times is one row per
task), anti-joined with the index by sort-merge join, and what is new is
appended.

Defined results: a null text counts as empty; texts are equal when identical
byte for byte. Among new equal texts the row with the largest id stays (a null
id only if there is no other); a text already in the index stays with the id
recorded there and no new row is kept. Rows repeated whole share one verdict,
and ``drop_duplicates`` lets one of them through. Other columns pass through.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.common import Scratch, as_row


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class DigestIndex:
    """The persistent index: a catalog table (digest, keep_id), bucketed and sorted by digest.

    ``buckets`` is fixed when the table is created; a few hundred MB of index
    rows (40 bytes each) per bucket is a good size.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = 64):
        if not re.fullmatch(r"\w+(\.\w+)*", table):
            raise ValueError(f"not a table name: {table}")
        self.spark, self.table, self.buckets = spark, table, buckets
        if not spark.catalog.tableExists(table):
            self._append(spark.range(0).select(text_digest(F.lit("")).alias("digest"), F.col("id").alias("keep_id")))

    @classmethod
    def temporary(cls, spark: SparkSession, buckets: int = 64) -> DigestIndex:
        """A new, empty index under a name of its own."""
        return cls(spark, f"text_digests_{uuid.uuid4().hex[:12]}", buckets)

    def _append(self, rows: DataFrame) -> None:
        # Dealt by bucket number, so that each append adds one file to a bucket however many tasks write.
        (
            rows.select("digest", "keep_id")
            .repartition(self.buckets, F.pmod(F.hash("digest"), F.lit(self.buckets)))
            .write.bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .mode("append")
            .saveAsTable(self.table)
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add a batch and return one row per distinct text of it.

        Columns: ``digest``, ``keep_id`` (id of the document that holds the
        text), ``group_size`` (rows of this batch with the text), ``repeats``
        (rows of this batch with that text and id) and ``known`` (the text was
        in the index before).
        """
        scratch = Scratch(self.spark, "exact-dedup")
        rows = docs.select(text_digest(docs[text_col]).alias("digest"), docs[id_col].cast("long").alias("id"))
        by_row = rows.groupBy("digest", "id").agg(F.count(F.lit(1)).alias("n"))
        batch = by_row.groupBy("digest").agg(
            F.max("id").alias("keep_id"),
            F.sum("n").alias("group_size"),
            F.max(F.struct(F.col("id"), F.col("n")))["n"].alias("repeats"),
        )
        batch = scratch.store(batch, "batch")
        new = batch.join(self.entries().hint("merge"), "digest", "left_anti")
        old = batch.drop("keep_id").join(self.entries().hint("merge"), "digest")
        both = new.withColumn("known", F.lit(False)).unionByName(old.withColumn("known", F.lit(True)))
        verdicts = scratch.store(both, "verdicts")
        self._append(verdicts.where("NOT known"))
        return verdicts


def label_duplicates(index: DigestIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``digest``, ``keep_id``, ``group_size``, ``kept``."""
    verdicts = index.add(docs, id_col, text_col)
    rows = docs.select(docs[id_col], text_digest(docs[text_col]).alias("digest"))
    return rows.join(verdicts, "digest").select(
        rows[id_col],
        "digest",
        "keep_id",
        "group_size",
        (~F.col("known") & rows[id_col].eqNullSafe(F.col("keep_id"))).alias("kept"),
    )


def drop_duplicates(index: DigestIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose text is new, one row per text, with the columns of ``docs``."""
    wanted = index.add(docs, id_col, text_col).where("NOT known").select("digest", "keep_id", "repeats")
    rows = docs.select(as_row(docs), docs[id_col].alias("id"), text_digest(docs[text_col]).alias("digest"))
    kept = rows.join(wanted, "digest").where(F.col("id").eqNullSafe(F.col("keep_id")))
    return kept.where("repeats = 1").unionByName(kept.where("repeats > 1").dropDuplicates(["digest"])).select("row.*")
