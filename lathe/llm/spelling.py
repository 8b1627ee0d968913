"""Grouping spelling variants: words of a corpus that differ by a single edit.

Two words are near if one inserted, deleted or replaced character turns one
into the other. That holds exactly if their common beginning and common end
together reach the longer word's length less one, which is tested on dense,
padded matrices of code points, many pairs at a time.

Which words meet: the edit lies in one of ``REGIONS`` parts of the word, and
all the rest agrees. So words are grouped by what is left of them without each
part, and every near pair meets in the group of the part that holds its edit,
counting there alone. Groups of more than ``TILE_WORDS`` are cut into tiles,
and pairs of tiles are separate work, so that no task has to hold a large group.

A word's ``form`` is its most frequent near word if that is ``ratio`` times as
frequent as the word itself, and its ``root`` is where the forms lead.

Defined results: null texts have no words; words shorter than ``least_length``
or rarer than ``least_count`` are left out; among equally frequent near words
the first in code-point order is the form. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import Scratch

#: Runs of the letters A-Z, a-z and U+00C0 to U+00FF, as UTF-8.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
#: Parts of a word that may hold the edit; more parts make smaller groups and more of them.
REGIONS = 4
TILE_WORDS = 1_000
#: Distinct words that a task sums up before it passes them on.
HELD_WORDS = 500_000


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): runs of letters in all texts, A to Z in lower case, with their number."""

    def rows(counts: Counter) -> pa.RecordBatch:
        found = [(t, n) for w, n in counts.items() if len(t := w.decode()) >= least_length]
        return pa.RecordBatch.from_arrays([pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for b in batches:
            for t in b.column(0).to_pylist():
                if t:
                    counts.update(LETTERS.findall(t.encode("utf-8", "surrogatepass").lower()))  # bytes: A to Z only
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    words = docs.select(docs[text_col]).mapInArrow(run, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _meeting(scratch: Scratch, words: DataFrame) -> DataFrame:
    """A row for each group that a word joins: longer (length of the longer word of a pair there), region, group, low, high, tile, word, n."""
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    rows = words.select("word", "n", longer).withColumn("region", F.explode(F.array(*map(F.lit, range(REGIONS)))))
    start = F.floor(F.col("region") * F.col("longer") / REGIONS).cast("int")
    rest = F.col("longer") - F.floor((F.col("region") + 1) * F.col("longer") / REGIONS).cast("int")
    group = F.xxhash64("longer", "region", F.substr("word", F.lit(1), start), F.right("word", rest))
    rows = scratch.store(rows.withColumn("group", group), "groups")
    large = rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / TILE_WORDS).alias("tiles")).where("tiles > 1")
    rows = rows.join(large, "group", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1).cast("long")))
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    return rows.select("longer", "region", "group", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "word", "n")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns from the left agree, for each pair of rows."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def near_in_groups(c: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near words among rows sorted by group; each row is compared with those after it in its group."""
    words = c["word"].astype(str)
    width = max(1, words.dtype.itemsize // 4)
    heads = words.view(np.uint32).reshape(-1, width)
    tails = np.array([w[::-1] for w in words.tolist()], f"U{width}").view(np.uint32).reshape(-1, width)
    length, longer, region = np.char.str_len(words), c["longer"], c["region"]
    starts = np.zeros(len(words), bool)
    for k in ("group", "low", "high"):
        starts[1:] |= c[k][1:] != c[k][:-1]
    group, found, apart = np.cumsum(starts), [], 0
    i = np.arange(len(words))
    while True:
        apart += 1
        i = i[i + apart < len(words)]
        i = i[group[i] == group[i + apart]]
        if not len(i):
            break
        k = i + apart
        begin, m = _common(heads[i], heads[k]), np.maximum(length[i], length[k])
        near = (begin + _common(tails[i], tails[k]) >= m - 1) & (m == longer[i]) & (longer[i] == longer[k])
        near &= (region[i] * m // REGIONS <= begin) & (begin < (region[i] + 1) * m // REGIONS) & (region[i] == region[k])
        near &= (c["low"][i] == c["high"][i]) | (c["tile"][i] != c["tile"][k])
        found.append((i[near], k[near]))
    return tuple(np.concatenate(x) if x else np.empty(0, int) for x in ([a for a, _ in found], [b for _, b in found]))


def near_words(scratch: Scratch, words: DataFrame) -> DataFrame:
    """(word, near, near_n): every word with each of its near words."""

    def links(part: pa.Table) -> Iterator[pa.RecordBatch]:
        cols = {n: part.column(n).to_numpy() for n in part.column_names}
        # Rows come by length; words of much different lengths are not padded to one width.
        sizes = np.frexp(cols["longer"])[1]
        for at in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(sizes)) + 1):
            if len(at) > 1:
                own = {n: x[at] for n, x in cols.items()}
                a, b = near_in_groups(own)
                a, b = np.append(a, b), np.append(b, a)
                yield pa.RecordBatch.from_arrays([pa.array(own["word"][a], pa.string()), pa.array(own["word"][b], pa.string()), pa.array(own["n"][b])], ["word", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in batches:
            if b.num_rows:
                # The last group may go on in the next batch.
                key = [b.column(b.schema.get_field_index(n)).to_numpy() for n in ("group", "low", "high")]
                last = np.logical_and.reduce([k == k[-1] for k in key])
                cut = b.num_rows - int(np.argmin(last[::-1])) if not last.all() else 0
                if cut:
                    yield from links(pa.Table.from_batches([*held, b.slice(0, cut)]))
                    held = []
                held.append(b.slice(cut))
        if held:
            yield from links(pa.Table.from_batches(held))

    keys = ["group", "low", "high"]
    return _meeting(scratch, words).repartition(*keys).sortWithinPartitions("longer", *keys).mapInArrow(run, "word string, near string, near_n long")


def _roots(scratch: Scratch, forms: DataFrame) -> DataFrame:
    """(word, root) for the words of ``forms`` (word, form); each round doubles the steps taken."""
    roots = scratch.store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = scratch.store(roots.join(onward, "root", "left"), "steps")
        if joined.where("next IS NOT NULL").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def variants(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) per word of the corpus."""
    scratch = Scratch(docs.sparkSession, "spelling")
    words = scratch.store(word_counts(docs, text_col, least_length, least_count), "words")
    near = near_words(scratch, words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("top")
    )
    has_form = -F.col("top.less") >= ratio * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(has_form, -F.col("top.less")).alias("form_n")
    )
    rows = scratch.store(rows, "forms")
    rooted = rows.join(_roots(scratch, rows.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
