"""The corpus operators applied to a folder of tables (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm import exact_dedup, language_model, mixing, near_vectors, packing, personal_data, repeats, simhash, token_files, toxicity, warc
from lathe.llm.common import Scratch
from lathe.session import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: which document keeps its text, how many hold it, and the text's SHA-256."""
    index = exact_dedup.DigestIndex.temporary(spark)
    return exact_dedup.label_duplicates(index, documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint over four-word shingles and the set linked within four bits."""
    rows = simhash.near_duplicates(documents(spark, data_dir), shingle_words=4, distance=4)
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words a mix of all sources at target weights takes."""
    mixed = mixing.mix(documents(spark, data_dir))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document: its place in training sequences of 1024 tokens."""
    return packing.pack(packing.cut(documents(spark, data_dir), tokenizer_path(), capacity=1024, end_id=2), capacity=1024)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token files and list each document as read back from them."""
    path = Scratch(spark, "token-files").path("files")
    token_files.write_tokens(documents(spark, data_dir), path, tokenizer_path(), end_id=0)
    return token_files.read_tokens(spark, path)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity score; a third of the documents is held out from learning."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.learn(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding: how many others have a cosine of 0.95 or more with it, and their connected set."""
    return near_vectors.near_duplicates(spark.read.parquet(table_path(data_dir, "embeddings")), threshold=0.95)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what is left without passages of 35 words or more that occur again."""
    left = repeats.without_repeats(documents(spark, data_dir), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list each page as read back from them."""
    path = Scratch(spark, "archives").path("warc")
    warc.write_archives(spark.read.parquet(table_path(data_dir, "pages")), path)
    return warc.read_archives(spark, path)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: personal data by kind, the spans found by rules, and all spans."""
    found = personal_data.find(documents(spark, data_dir))
    count = lambda k: F.size(F.filter("rule_spans", lambda s: s["kind"] == personal_data.KINDS.index(k))).cast("long").alias(f"n_{k}")
    digest = F.sha2(personal_data.listed(F.col("rule_spans")), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, personal_data.KINDS), digest, personal_data.listed(F.col("all_spans")).alias("spans"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log10 probability by single words and by word pairs; a seventh of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = language_model.score(documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
