"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Each text becomes a 64-bit fingerprint. Distinct fingerprints that differ in at
most ``distance`` bits are linked. Two such fingerprints agree on some choice
of bit blocks, so rows are dealt by the bits of each choice, and every group is
searched through an index: fingerprints sorted by Gray rank, with upper nodes
that hold the bits all fingerprints below share. A pair of nodes whose shared
bits already differ in more than ``distance`` places is dropped whole.

Defined results: a null or empty text has fingerprint 0 and links like any
other; equal fingerprints are one node of the index whatever their number, so
copies cost nothing. Component ids ignore null document ids unless there is no
other. Other columns are ignored, or pass through ``drop_near_duplicates``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import WORD, Scratch, map_sorted_groups, row_key, take_rows
from lathe.llm.graph import components, merge_sets

#: Rows that one search of the index takes at most; larger groups are searched page against page.
PAGE_ROWS = 16_384
FANOUT = 4
UPPER = {i: i + 32 for i in range(65, 91)}


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number."""
    words = re.findall(WORD, (text or "").translate(UPPER))
    if not words:
        return 0
    data = " ".join(words).encode("utf-8", "surrogatepass")
    ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 32), len(data))
    n = min(shingle_words, len(words))
    starts, ends = np.append(0, ends[:-1] + 1)[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), 65_536):
        hashes = [digest(data[a:b], 42) for a, b in zip(starts[at : at + 65_536], ends[at : at + 65_536])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(doc_id, row_key, fingerprint), one row per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle_words) for t in b.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), prints], ["doc_id", "row_key", "fingerprint"])

    rows = docs.select(docs[id_col].cast("long"), row_key(docs, id_col, text_col), docs[text_col])
    return rows.mapInArrow(run, "doc_id long, row_key long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(shared bits' mask, their value) per node, from the codes up to one root."""
    levels = [(np.full(len(codes), ~np.uint64(0)), codes)]
    while len(levels[-1][0]) > 1:
        mask, value = levels[-1]
        at = np.arange(0, len(mask), FANOUT)
        same = ~(np.bitwise_or.reduceat(value, at) ^ np.bitwise_and.reduceat(value, at))
        mask = np.bitwise_and.reduceat(mask, at) & same
        levels.append((mask, value[at] & mask))
    return levels


def link_codes(codes: np.ndarray, distance: int) -> np.ndarray:
    """For each of the distinct ``codes``, the position of one code of its linked set (itself for a set's first)."""
    order = np.argsort(gray_rank(codes))
    levels, parent = _levels(codes[order]), np.arange(len(codes))
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if len(a) > 65_536:
            todo += [(level, a[i : i + 65_536], b[i : i + 65_536]) for i in range(0, len(a), 65_536)]
            continue
        mask, value = levels[level]
        near = np.bitwise_count((value[a] ^ value[b]) & mask[a] & mask[b]) <= distance
        a, b = a[near], b[near]
        if level:
            below = len(levels[level - 1][0])
            step = np.arange(FANOUT)
            a = np.repeat(a[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
            b = np.tile(b[:, None] * FANOUT + step, FANOUT).ravel()
            valid = (a <= b) & (b < below)
            if len(a := a[valid]):
                todo.append((level - 1, a, b[valid]))
            continue
        parent = merge_sets(parent, a, b)
    out = np.empty(len(codes), np.int64)
    out[order] = order[parent]
    return out


def block_masks(rows: int, distance: int) -> list[int]:
    """Masks such that codes within ``distance`` bits agree under one of them at least.

    The 64 bits are cut into blocks, and each mask leaves out ``distance`` of
    them. More blocks make groups smaller and rows more; the fewest blocks are
    taken for which unrelated codes make groups of a few thousand.
    """
    blocks = distance + 1
    while blocks < 2 * distance + 2 and rows / 2 ** (64 * (blocks - distance) / blocks) > 2_000:
        blocks += 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    assert len(masks) == comb(blocks, distance)
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(scratch: Scratch, codes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``distance`` bits."""
    masks = block_masks(codes.count(), distance)
    dealt = codes.select(
        "fingerprint",
        F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("key"),
    )
    large = dealt.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / (PAGE_ROWS // 2)).alias("pages")).where("pages > 2")
    paged = dealt.join(scratch.store(large, "large-groups"), "key", "left").withColumn("pages", F.coalesce("pages", F.lit(1)))
    page = F.pmod(F.xxhash64("fingerprint"), F.col("pages"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pages") - 1))
    paged = paged.select("fingerprint", "key", page.alias("page"), other.alias("other"))
    paged = paged.select(F.xxhash64("key", F.least("page", "other"), F.greatest("page", "other")).alias("key"), "fingerprint")

    def search(group: dict[str, np.ndarray]) -> dict[str, np.ndarray] | None:
        codes = group["fingerprint"]
        if len(codes) < 2:
            return None
        first = codes[link_codes(codes.view(np.uint64), distance)]
        linked = first != codes
        return {"a": codes[linked], "b": first[linked]}

    return map_sorted_groups(paged, ["key"], search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int, distance: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, row_key, fingerprint, component_id) per document; component_id is the least id linked."""
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.store(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    codes = scratch.store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "codes")
    sets = components(scratch, fingerprint_links(scratch, codes.select("fingerprint"), distance))
    joined = codes.join(sets, codes["fingerprint"] == sets["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = scratch.store(joined.join(named, "component").select("fingerprint", "component", "component_id"), "labels")
    return rows.join(labels, "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, distance: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each linked set, the one with the least id, with the columns of ``docs``."""
    rows = near_duplicates(docs, shingle_words, distance, id_col, text_col)
    by_row = rows.groupBy("component", "doc_id", "row_key").agg(F.count(F.lit(1)).alias("repeats"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "repeats")).alias("first")
    return take_rows(docs, by_row.groupBy("component").agg(first).select("first.*"), id_col, text_col)
