"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents left so far and the folder that
holds the other tables, and returns the documents it keeps; the last one
returns their places in training sequences. Stages are written as Parquet and
read again, so that a run goes on from whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lathe.llm import exact_dedup, mixing, packing, simhash, toxicity
from lathe.llm.common import Scratch
from lathe.llm.queries import documents, tokenizer_path
from lathe.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the ``labels`` table does not find toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(exact_dedup.DigestIndex.temporary(spark), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set whose fingerprints lie within four bits of each other."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 1024 tokens."""
    return packing.pack(packing.cut(docs, tokenizer_path(), capacity=1024, end_id=2), capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    scratch, docs = Scratch(spark, "corpus"), documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
