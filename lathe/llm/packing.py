"""Packing documents into training sequences of a fixed length (sum-of-squares rule).

A document is its token ids and an end id. Documents longer than a sequence
are cut into full pieces, with the shorter one first. Longest first, each shorter
piece goes to the open sequence for which the squared numbers of open sequences
per remaining gap add up to the least, and to a new one only where none has room.
That keeps many different gaps on offer, so almost all sequences fill up. Pieces are packed in groups;
what lies in sequences that stayed open is packed again with that of other
groups.

Defined results: a null or empty text is its end id alone; rows repeated whole
are packed as often as they occur; ids of documents are whole numbers or null.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import Scratch
from lathe.llm.rounds import settle
from lathe.llm.tokens import tokenizer_json, worker_encoder

GROUP_ROWS = 4_000
NO_ID = -(2**63)
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 (of its ids as little-endian 32-bit numbers)."""
    definition = tokenizer_json(tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        for b in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                ids = memoryview(encoder.encode(text.as_py() or "") + end)
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, i, x, y - x, zlib.crc32(ids[4 * x : 4 * y])) for i, (x, y) in enumerate(zip(cuts, cuts[1:]))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(run, PIECES)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset) of each length, and the gap left in each bin; lengths are at most ``capacity``."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)  # open bins per gap; full bins don't count
    gaps: list[int] = []
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = counts[size:] > 0
        if fits.any():
            # Change of the sum of squares: a bin of gap g becomes one of gap g - size.
            change = counts[: capacity + 1 - size] - counts[size:] + 1
            change[0] -= counts[0] + 1
            best = int(np.where(fits, change, np.iinfo(np.int64).max).argmin())
            chosen = open_bins[best + size].pop()
            counts[best + size] -= 1
        else:
            chosen, best = len(gaps), capacity - size
            gaps.append(capacity)
        bins[i], offsets[i], gaps[chosen] = chosen, capacity - gaps[chosen], best
        if best:
            open_bins[best].append(chosen)
            counts[best] += 1
    return bins, offsets, np.array(gaps, np.int64)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (as from ``cut``) with ``sequence_id`` and ``offset``."""
    scratch = Scratch(pieces.sparkSession, "packing")
    stored = scratch.store(pieces, "pieces")
    full = stored.where(F.col("length") == capacity)
    full = full.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    rows = stored.where(F.col("length") < capacity).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    rows = rows.withColumn("part", F.lit(0).cast("long")).withColumn("spread", F.xxhash64("doc_id", "piece", "ids_crc32"))

    def step(group: dict[str, np.ndarray], round_no: int, last: bool) -> dict[str, np.ndarray]:
        order = np.lexsort((group["ids_crc32"], group["spread"]))
        out = {k: v[order] for k, v in group.items()}
        bins, out["offset"], gaps = pack_lengths(out["length"], capacity)
        # Above all sequences of full pieces; then round, group and bin.
        out["sequence_id"] = (1 << 62) + (round_no << 56) + (out.pop("group").astype(np.int64) << 22) + bins
        out["open"] = (gaps[bins] > 0) & (not last)
        return out

    schema = PIECES + ", part long, spread long, sequence_id long, offset long, open boolean"
    packed = settle(scratch, rows, step, schema, GROUP_ROWS).select(*full.columns)
    return full.unionByName(packed.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))
