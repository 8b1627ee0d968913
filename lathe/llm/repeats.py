"""Removing passages that occur more than once anywhere in a corpus, by seed and extend.

Seed: the anchor of a window of ``window`` words is the least hash among the
shorter runs of words in it (winnowing). Neighbouring windows mostly share their
anchor, and equal windows have equal anchors at the same place, so documents are
joined on anchors that occur again, and all other text is left alone.

Extend: an anchor's context reaches as far to both sides as windows have it as
their anchor. Occurrences whose whole context is equal repeat each other in full,
however many they are. Of each different context around an anchor one example
is extended word by word to both sides: a window repeats if another context
agrees with it over its whole length. Repeated windows of neighbouring anchors
join up to maximal repeats, and their words go.

No pair of occurrences is ever formed: contexts and windows are counted, before
rows are shuffled and again after, so a passage that a third of the corpus shares
costs no more than others.

Defined results: null texts have no words; texts shorter than a window keep all
of theirs; rows repeated whole repeat each other; the first occurrence of a
passage goes too. Passages count as equal when the 64-bit hashes of their anchor
and of all their words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import Scratch, row_key

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
ANCHORS = "row_key long, start int, windows int, seed long, context long"
EXTENDED = "seed long, context long, place int, name long"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per word of the text."""
    words = (text or "").encode("utf-8", "surrogatepass").split()  # splits at the six ASCII white-space bytes
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


class Runs:
    """Hashes of runs of words, from the words' hashes."""

    def __init__(self, words: np.ndarray):
        self.total = np.append(np.uint64(0), np.cumsum(words * _powers(BASE, len(words)), dtype=np.uint64))
        self.shift = _powers(INVERSE, len(words) + 1)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.total[end] - self.total[start]) * self.shift[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def reach(window: int) -> int:
    """Number of shorter runs that a window's anchor is chosen from; at most 32, so that a mask of windows fits an integer."""
    return min(window // 2 + 1, 32)


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(start, windows, seed, context) per anchor.

    ``start``: where its first window starts; ``windows``: how many have it;
    ``seed``: its hash; ``context``: the hash of all words of its windows.
    """
    n = len(words) - window + 1
    if n < 1:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    runs, choices = Runs(words), reach(window)
    first = np.arange(n + choices - 1)
    seeds = runs.hashes(first, first + (window - choices + 1))

    def least(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(seeds[b] < seeds[a], b, a)

    at, span = first, 1  # the first least seed among the next ``span``
    while span * 2 <= choices:
        at, span = least(at[:-span], at[span:]), span * 2
    at = least(at[:n], at[choices - span :][:n])
    start = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    windows = np.diff(np.append(start, n))
    return start, windows, seeds[at[start]], runs.hashes(start, start + windows + window - 1)


def _batch(columns: list[tuple[np.ndarray, ...]], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    kinds = {"long": np.int64, "int": np.int32}
    joined = [np.concatenate(c) for c in zip(*columns)]
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64).astype(kinds[k], copy=False)) for c, (_, k) in zip(joined, fields)], [n for n, _ in fields])


def find_anchors(docs: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """The anchors of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held, size = [], 0
            for key, text in zip(b.column(0).to_pylist(), b.column(1)):
                start, *others = anchors(word_hashes(text.as_py()), window)
                held.append((np.full(len(start), key, np.int64), start, *others))
                size += len(start)
                if size > 100_000:
                    yield _batch(held, ANCHORS)
                    held, size = [], 0
            if held:
                yield _batch(held, ANCHORS)

    return docs.select(row_key(docs, id_col, text_col), docs[text_col]).mapInArrow(run, ANCHORS)


def extend(docs: DataFrame, examples: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """A row per window of each example: its anchor and context, its ``place`` there and the hash of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held, size = [], 0
            for text, found in zip(b.column(0), b.column(1)):
                runs = Runs(word_hashes(text.as_py()))
                start, windows, seed, context = (found.values.field(i).to_numpy() for i in range(4))
                place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                at = np.repeat(start, windows) + place
                held.append((np.repeat(seed, windows), np.repeat(context, windows), place, runs.hashes(at, at + window).view(np.int64)))
                size += len(at)
                if size > 100_000:
                    yield _batch(held, EXTENDED)
                    held, size = [], 0
            if held:
                yield _batch(held, EXTENDED)

    by_row = examples.groupBy("row_key").agg(F.collect_list(F.struct("start", "windows", "seed", "context")).alias("found"))
    # Rows repeated whole share their key, and their windows must count once.
    rows = docs.select(row_key(docs, id_col, text_col).alias("row_key"), docs[text_col].alias("text"))
    return rows.join(by_row, "row_key").select("text", "found").mapInArrow(run, EXTENDED).distinct()


def repeated_windows(scratch: Scratch, docs: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """(row_key, found): per text its anchors with repeated windows, as (start, mask of the windows from there on)."""
    every = scratch.store(find_anchors(docs, window, id_col, text_col), "anchors")
    # Stored before each join, so that Spark can split the rows of a frequent anchor among tasks.
    again = scratch.store(every.groupBy("seed").count().where("count > 1").select("seed"), "seeds")
    matched = scratch.store(every.join(again, "seed"), "matched")
    scratch.drop(every)  # the largest table of the run

    example = [F.first(c).alias(c) for c in ("row_key", "start", "windows")]
    contexts = scratch.store(matched.groupBy("seed", "context").agg(F.count(F.lit(1)).alias("n"), *example), "contexts")
    differing = scratch.store(contexts.groupBy("seed").count().where("count > 1").select("seed"), "differing")
    windows = scratch.store(extend(docs, contexts.join(differing, "seed"), window, id_col, text_col), "windows")
    agreeing = scratch.store(windows.groupBy("seed", "name").count().where("count > 1").select("seed", "name"), "agreeing")

    partly = windows.join(agreeing, ["seed", "name"]).select("seed", "context", F.expr("shiftleft(1L, place)").alias("mask"))
    wholly = contexts.where("n > 1").select("seed", "context", F.expr("shiftleft(1L, windows) - 1").alias("mask"))
    masks = scratch.store(partly.unionByName(wholly).groupBy("seed", "context").agg(F.bit_or("mask").alias("mask")), "masks")
    found = matched.join(masks, ["seed", "context"]).groupBy("row_key").agg(F.collect_set(F.struct("start", "mask")).alias("found"))
    found = scratch.store(found, "repeated")
    for table in (matched, contexts, windows):
        scratch.drop(table)
    return found


def without_repeats(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) per document; ``kept``: the words left, joined by a space."""
    scratch = Scratch(docs.sparkSession, "repeats")
    by_row = repeated_windows(scratch, docs, window, id_col, text_col)
    places = np.arange(reach(window))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n_words, n_removed, kept = [], [], []
            for t, found in zip(b.column(1), b.column(2)):
                words = (t.as_py() or "").encode("utf-8", "surrogatepass").split()
                gone = np.zeros(len(words) + 1, np.int64)
                if found.is_valid:
                    start, mask = (found.values.field(i).to_numpy()[:, None] for i in range(2))
                    at = (start + places)[(mask >> places & 1).astype(bool)]
                    gone[at] += 1
                    np.subtract.at(gone, at + window, 1)
                gone = np.cumsum(gone)[:-1] > 0
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if gone.any() else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"]
            )

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"), row_key(docs, id_col, text_col).alias("row_key"))
    return rows.join(by_row, "row_key", "left").select("doc_id", "text", "found").mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
