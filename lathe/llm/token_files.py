"""Token ids in binary files of Simple-8b words.

Documents are written in ascending id order (null first), each followed by an
end id. A file is a run of blocks; a block holds whole or partial documents:

    magic ``S8B1`` | bytes that follow | documents | ids | words | escapes
    per document: id, whether it has one, ids in this block, whether it ends here
    selectors and payload: 64-bit words; escapes: ids that need over 60 bits' share
    a line feed

All numbers are little-endian. A word's lowest 4 bits select how many ids it
holds and of how many bits each. Ids that no selector can hold stand in the
escape list, with 0 in their place.

Defined results: a null text is empty and has its end id alone; repeated rows
are written as often as they occur, ties by text; other columns are ignored.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.llm.common import Scratch
from lathe.llm.tokens import tokenizer_json, worker_encoder

#: Ids per word and their bits, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
#: Ids below ``WIDTHS[s]`` fit selector ``s``.
WIDTHS = np.uint64(1) << BITS.astype(np.uint64)
HEADER = "<4sQIIII"
DOC = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("ids", "<u4"), ("ends", "u1")])
BLOCK_IDS = 65_536
#: About so much text goes to one file; a longer document still stays in one.
FILE_CHARS = 16_000_000


def encode_words(ids: np.ndarray) -> np.ndarray:
    """Pack ids below 2**60 into Simple-8b words, as many per word as fit."""
    n, size = len(ids), 1
    # The selector that each id needs, and from it the greatest need among the next ``size`` ids.
    need = np.searchsorted(WIDTHS, ids.astype(np.uint64), side="right").astype(np.uint8)
    choice = np.full(n, len(COUNTS) - 1, np.uint8)
    for s, count in reversed(list(enumerate(COUNTS.tolist()))):
        if count > n:
            break
        need = np.maximum(need[: len(need) - (count - size)], need[count - size :])
        choice[: len(need)][need <= s] = s
        size = count
    steps, starts, at = COUNTS[choice].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    words = choice[starts].astype("<u8")
    for s, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        own = np.flatnonzero(choice[starts] == s)
        for k in range(count) if len(own) else ():
            words[own] |= ids[starts[own] + k].astype(np.uint64) << np.uint64(4 + k * bits)
    return words


def decode_words(words: np.ndarray) -> np.ndarray:
    """The ids that ``encode_words`` packed."""
    choice = (words & np.uint64(15)).astype(np.int64)
    starts = np.cumsum(COUNTS[choice]) - COUNTS[choice]
    ids = np.empty(int(COUNTS[choice].sum()), np.uint64)
    for s, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        own = np.flatnonzero(choice == s)
        for k in range(count) if len(own) else ():
            ids[starts[own] + k] = (words[own] >> np.uint64(4 + k * bits)) & np.uint64((1 << bits) - 1)
    return ids


def write_block(docs: list[tuple[int | None, int, bool]], ids: np.ndarray) -> bytes:
    """One block, without the closing line feed; ``docs``: id, ids in this block, whether it ends here."""
    table = np.array([(d or 0, d is not None, n, ends) for d, n, ends in docs], DOC).tobytes()
    large = np.flatnonzero(ids >= 1 << 20)
    escapes = np.stack([large, ids[large]], axis=1).astype("<u4").tobytes()
    words = encode_words(np.where(ids >= 1 << 20, 0, ids)).tobytes()
    size = len(table) + len(words) + len(escapes)
    return struct.pack(HEADER, b"S8B1", size, len(docs), len(ids), len(words) // 8, len(large)) + table + words + escapes


def read_blocks(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(documents, ids) of each block of a file."""
    at = 0
    while at < len(data):
        magic, size, docs, ids, words, large = struct.unpack_from(HEADER, data, at)
        if magic != b"S8B1":
            raise ValueError(f"no block at byte {at}")
        at += struct.calcsize(HEADER)
        table = np.frombuffer(data, DOC, docs, at)
        out = decode_words(np.frombuffer(data, "<u8", words, at + table.nbytes))[:ids].astype("<u4")
        escapes = np.frombuffer(data, "<u4", 2 * large, at + table.nbytes + 8 * words).reshape(-1, 2)
        out[escapes[:, 0]] = escapes[:, 1]
        yield table, out
        at += size + 1


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document and write the files, which follow each other by name."""
    definition = tokenizer_json(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        held, parts, room = [], [], BLOCK_IDS

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([write_block(held, np.concatenate(parts))], pa.binary())], ["block"])

        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                ids = np.append(np.frombuffer(encoder.encode(text.as_py() or ""), "<u4"), np.uint32(end_id))
                while len(ids):
                    piece, ids = ids[:room], ids[room:]
                    held.append((doc_id, len(piece), not len(ids)))
                    parts.append(piece)
                    room -= len(piece)
                    if not room:
                        yield block()
                        held, parts, room = [], [], BLOCK_IDS
        if held:
            yield block()

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    sorted_rows = rows.repartitionByRange(chars // FILE_CHARS + 1, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    # The text writer writes bytes as they are and ends each with a line feed, on any file system.
    sorted_rows.mapInArrow(run, "block binary").select(F.col("block").cast("string")).write.text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document, from the files; ``start``: ids of all before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, data in zip(b.column(0).to_pylist(), b.column(1)):
                rows, start, n, crc = [], 0, 0, 0
                for table, ids in read_blocks(data.as_py()):
                    at = 0
                    for doc_id, has_id, count, ends in table.tolist():
                        crc = zlib.crc32(ids[at : at + count], crc)
                        at, n = at + count, n + count
                        if ends:
                            rows.append((name, doc_id if has_id else None, start, n, crc))
                            start, n, crc = start + n, 0, 0
                if rows:
                    kinds = (pa.string(), *[pa.int64()] * 4)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["file", "doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1), "content")
    rows = files.mapInArrow(run, "file string, doc_id long, start long, n_tokens long, ids_crc32 long")
    rows = Scratch(spark, "token-rows").store(rows, "rows")
    # One row per file, so the running total over all files is a small table.
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(totals.select("file", before.alias("before")), "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
