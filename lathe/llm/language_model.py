"""Scoring texts with a word-pair language model learned from a corpus.

The model is an n-gram trie of two levels, words and the words that follow
them, cut into shards by the first word. In each shard Elias-Fano sequences
hold the words, pointers to where each word's followers begin, and the
followers, ascending within their word; quantised smoothed probabilities stand
beside them. A pair is looked up by searching its first word, following the
pointers, and searching the second word among that word's followers.

Work goes in blocks of a few million words. A block sends each of its distinct
pairs once to the pair's shard, which counts those of all blocks, builds its
part of the trie, and answers every block. So the model grows with the corpus,
no task or machine ever holds it whole, and no text is moved. A word that is
more common than a shard is large has its followers spread over several.

Probabilities: p(w) = (c(w) + 1) / (N + V + 1), and after the word v,
p(w|v) = (c(v, w) + PRIOR * p(w)) / (c(v) + PRIOR), which sums to 1 over all
words and one unknown one. A text's end is a word, and stands before its first.

Defined results: null texts are empty and consist of their end; where nothing
is learned, all words are unknown and equally likely. Words are told apart by
64-bit hashes, and followers within a shard by 40 bits of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import Scratch

#: Words that the unigram probability counts for when followers are rare.
PRIOR = 50.0
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 1_000_000
#: Steps of a quantised probability, and the powers of ten that they cover.
STEPS, POWERS = 65_534, 16
#: The end of a text; no word holds white space.
END = b"\n"


class EliasFano:
    """Ascending whole numbers: their low bits as they are, their high bits in unary."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.n = len(values)
        room = int(values[-1]) // self.n if self.n else 0
        self.shift = np.uint64(max(0, room.bit_length() - 1))
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= self.shift)
        self.low = (values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(kind)
        ones = (values >> self.shift).astype(np.int64) + np.arange(self.n)
        bits = np.zeros(int(ones[-1]) + 1 if self.n else 0, bool)
        bits[ones] = True
        self.high = np.packbits(bits)

    def ready(self) -> EliasFano:
        """Note where the ones of the unary part stand, for access by position."""
        self.ones = np.flatnonzero(np.unpackbits(self.high))
        return self

    def at(self, i: np.ndarray) -> np.ndarray:
        return ((self.ones[i] - i).astype(np.uint64) << self.shift) | self.low[i]

    def successor(self, x: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The first position in [first, end) whose value is ``x`` or more, else ``end``."""
        low, high = first.copy(), end.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            less = self.at(middle) < x[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < high[open_]]
        return low


class Trie:
    """One shard: ``words`` (ascending), and the pairs (place of the first word, follower), ascending, with codes."""

    def __init__(self, words: np.ndarray, first: np.ndarray, follower: np.ndarray, codes: np.ndarray):
        sizes = np.bincount(first, minlength=len(words))
        ends = np.cumsum(sizes)
        self.words, self.pointers = EliasFano(words).ready(), EliasFano(np.append(0, ends)).ready()
        # Followers of a word begin where those of the word before it end, so that the level ascends.
        last = np.where(sizes > 0, follower[np.maximum(ends - 1, 0)] + 1, 0) if len(follower) else np.zeros(len(words), np.int64)
        base = np.cumsum(last) - last
        self.followers, self.codes = EliasFano(base[first] + follower).ready(), np.append(codes, 0).astype(np.uint16)

    def places(self, words: np.ndarray) -> np.ndarray:
        """Where words stand, and -1 for those that do not."""
        n = self.words.n
        at = self.words.successor(words, np.zeros(len(words), np.int64), np.full(len(words), n))
        found = at < n
        found[found] = self.words.at(at[found]) == words[found]
        return np.where(found, at, -1)

    def find(self, place: np.ndarray, follower: np.ndarray) -> np.ndarray:
        """The codes of pairs, 0 where they are unknown."""
        out = np.zeros(len(place), np.uint16)
        known = np.flatnonzero((place >= 0) & (follower >= 0))
        if not len(known) or not self.followers.n:
            return out
        place, follower = place[known], follower[known]
        first, end = (self.pointers.at(place + k).astype(np.int64) for k in (0, 1))
        base = np.where(first > 0, self.followers.at(np.maximum(first - 1, 0)).astype(np.int64) + 1, 0)
        wanted = (base + follower).astype(np.uint64)
        at = self.followers.successor(wanted, first, end)
        hit = at < end
        hit[hit] = self.followers.at(at[hit]) == wanted[hit]
        out[known[hit]] = self.codes[at[hit]]
        return out


def _planes(numbers: np.ndarray) -> bytes:
    """Little-endian numbers by byte position, compressed."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T), "zstd", asbytes=True)


def _numbers(planes: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(planes, n * width, "zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, n).T).view(kind).ravel()


BLOCKS = {
    "block": pa.int64(),
    "ids": pa.list_(pa.int64()),
    "sizes": pa.list_(pa.int32()),
    "learned": pa.list_(pa.bool_()),
    "n_words": pa.int64(),
    "n_learned": pa.int64(),
    "words": pa.binary(),
    "names": pa.binary(),
}
BLOCK_DDL = "block long, ids array<long>, sizes array<int>, learned array<boolean>, n_words long, n_learned long, words binary, names binary"


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts of (id, text, learned) as places in the block's own list of words; ``names`` are those words' hashes."""

    def block(number: int, texts: list[tuple[int | None, bool, np.ndarray]], known: dict[bytes, int]) -> pa.RecordBatch:
        ids, learned, words = zip(*texts)
        sizes = [len(w) for w in words]
        names = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
        row = [number, ids, sizes, learned, sum(sizes), sum(n for n, k in zip(sizes, learned) if k), _planes(np.concatenate(words)), names.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, BLOCKS.values())], names=list(BLOCKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, texts, n, known = TaskContext.get().partitionId() << 32, [], 0, _word_list()
        for b in batches:
            for i, text, learned in zip(*(c.to_pylist() for c in b.columns)):
                # As bytes, lower() changes A to Z only, and split() knows the six ASCII white-space characters only.
                found = (text or "").encode("utf-8", "surrogatepass").lower().split()
                found.append(END)
                texts.append((i, bool(learned), np.fromiter(map(known.__getitem__, found), np.int32, len(found))))
                n += len(found)
                if n >= BLOCK_WORDS:
                    yield block(number, texts, known)
                    number, texts, n, known = number + 1, [], 0, _word_list()
        if texts:
            yield block(number, texts, known)

    return docs.mapInArrow(run, BLOCK_DDL)


def _word_list() -> dict[bytes, int]:
    """Gives each new word the next place; the end has place 0."""
    known: defaultdict[bytes, int] = defaultdict()
    known.default_factory = known.__len__
    known[END]
    return known


class _Pairs:
    """A block's words and distinct pairs, in the order of the shards that they go to."""

    def __init__(self, row: dict, shards: int, common: dict[int, int]):
        self.names = np.frombuffer(row["names"], np.uint64)
        self.words, n = _numbers(row["words"], row["n_words"], np.int32), len(self.names)
        self.sizes = np.array(row["sizes"])
        self.learned = np.repeat(np.array(row["learned"]), self.sizes)
        pairs, self.place = np.unique(np.append(0, self.words[:-1]).astype(np.int64) * n + self.words, return_inverse=True)
        first, second = np.divmod(pairs, n)
        parts = np.ones(n, np.uint64)
        for place in np.flatnonzero(np.isin(self.names, np.fromiter(common, np.uint64, len(common)))).tolist():
            parts[place] = common[int(self.names[place])]
        home = self.names % np.uint64(shards)
        shard = (home[first] + self.names[second] % parts[first]) % np.uint64(shards)
        self.order = np.argsort(shard, kind="stable")
        self.first, self.second, self.pair_shard = first[self.order], second[self.order], shard[self.order].astype(np.int64)
        # A word spread over several shards is told to each of them.
        word = np.repeat(np.arange(n), parts.astype(np.int64))
        part = np.arange(len(word)) - np.repeat(np.cumsum(parts.astype(np.int64)) - parts.astype(np.int64), parts.astype(np.int64))
        shard = ((home[word] + part.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((word, shard))
        self.word, self.word_shard = word[order], shard[order]

    def messages(self, block: int) -> Iterator[dict]:
        n = len(self.names)
        counts = np.bincount(self.words[self.learned], minlength=n)[self.word]
        pair_counts = np.bincount(self.place[self.learned], minlength=len(self.order))[self.order]
        of_word = np.searchsorted(self.word_shard * n + self.word, self.pair_shard * n + self.first)
        followers = np.bincount(of_word, minlength=len(self.word))
        names = self.names[self.second].view(np.uint8).reshape(-1, 8)[:, :FOLLOWER_BYTES]
        for shard in np.unique(self.word_shard).tolist():
            w, p = (slice(*np.searchsorted(s, [shard, shard + 1])) for s in (self.word_shard, self.pair_shard))
            yield {
                "shard": shard, "block": block, "names": self.names[self.word[w]].tobytes(), "counts": _planes(counts[w]),
                "followers": _planes(followers[w].astype(np.int32)), "follower_names": names[p].tobytes(), "pair_counts": _planes(pair_counts[p].astype(np.int32)),
            }


#: Bytes of a follower's hash.
FOLLOWER_BYTES = 5
MESSAGE_DDL = "shard long, block long, names binary, counts binary, followers binary, follower_names binary, pair_counts binary"
ANSWER_DDL = "shard long, block long, known long, counts binary, codes binary"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for b in batches:
        for i in range(b.num_rows):
            yield {n: c[i].as_py() for n, c in zip(b.schema.names, b.columns)}


def _batch(row: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], pa.binary() if isinstance(v, bytes) else pa.int64()) for v in row.values()], names=list(row))


def _answers(messages: list[dict], shards: int) -> Iterator[dict]:
    """Count the pairs of all blocks in one shard, build its trie, and look every block's pairs up in it."""
    names = [np.frombuffer(m["names"], np.uint64) for m in messages]
    counts = [_numbers(m["counts"], len(n), np.int64) for m, n in zip(messages, names)]
    followers = [_numbers(m["followers"], len(n), np.int32) for m, n in zip(messages, names)]
    follower_names = []
    for m in messages:
        short = np.frombuffer(m["follower_names"], np.uint8).reshape(-1, FOLLOWER_BYTES)
        follower_names.append(np.pad(short, ((0, 0), (0, 8 - FOLLOWER_BYTES))).view(np.int64).ravel())
    pair_counts = np.concatenate([_numbers(m["pair_counts"], len(f), np.int32) for m, f in zip(messages, follower_names)])
    words, at = np.unique(np.concatenate(names), return_inverse=True)
    totals = np.bincount(at, np.concatenate(counts), len(words)).astype(np.int64)
    known = totals > 0
    seen = pair_counts > 0
    first = (np.cumsum(known) - 1)[np.repeat(at, np.concatenate(followers))[seen]]
    words, totals = words[known], totals[known]
    listed, second = np.unique(np.concatenate(follower_names)[seen], return_inverse=True)
    pairs, at = np.unique(first * max(1, len(listed)) + second, return_inverse=True)
    first, second = np.divmod(pairs, max(1, len(listed)))
    share = np.bincount(at, pair_counts[seen], len(pairs)) / (totals[first] + PRIOR)
    trie = Trie(words, first, second, _coded(share))
    at_home = int((words % np.uint64(shards) == messages[0]["shard"]).sum())
    for m, n, f, follower in zip(messages, names, followers, follower_names):
        place = trie.places(n)
        near = np.minimum(np.searchsorted(listed, follower), max(0, len(listed) - 1))
        second = np.where(listed[near] == follower, near, -1) if len(listed) else np.full(len(follower), -1)
        found = np.where(place >= 0, np.append(totals, 0)[place], 0)
        yield {"shard": m["shard"], "block": m["block"], "known": at_home, "counts": _planes(found), "codes": _planes(trie.find(np.repeat(place, f), second))}


def _coded(share: np.ndarray) -> np.ndarray:
    """A probability above 0 as 1 (certain) to ``STEPS``."""
    return (1 + np.minimum(np.rint(-np.log10(share) / POWERS * STEPS), STEPS)).astype(np.uint16)


def _share(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** (-(codes.astype(float) - 1) * POWERS / STEPS), 0.0)


def score(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) per text, learned from the rows where ``learn_from`` holds.

    ``base_score`` is the log10 probability of the text by single words,
    ``score`` that by pairs; ``n_known`` counts words that were learned.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learned"))
    blocks = scratch.store(_blocks(rows), "blocks")
    n_words, n_learned = (x or 0 for x in blocks.agg(F.sum("n_words"), F.sum("n_learned")).first())
    shards = -(-n_words // SHARD_WORDS) or 1

    def common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            counts = np.bincount(_numbers(row["words"], row["n_words"], np.int32))
            often = np.flatnonzero(counts * 4 * shards > row["n_words"])
            names = np.frombuffer(row["names"], np.int64)[often]
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(counts[often])], names=["name", "n"])

    # At most 4 words per shard and block, and 4 per shard in all, can be this common.
    often = blocks.select("n_words", "words", "names").mapInArrow(common_words, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    common = {r["name"] % (1 << 64): min(shards, -(-2 * r["n"] // SHARD_WORDS)) for r in often.where(F.col("n") > SHARD_WORDS // 2).collect()}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield from map(_batch, _Pairs(row, shards, common).messages(row["block"]))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, messages in groupby(_rows(batches), lambda r: r["shard"]):
            yield from map(_batch, _answers(list(messages), shards))

    sent = blocks.drop("ids").mapInArrow(send, MESSAGE_DDL).repartition("shard").sortWithinPartitions("shard")
    answers = scratch.store(sent.mapInArrow(answer, ANSWER_DDL), "answers")
    known = answers.groupBy("shard").agg(F.max("known").alias("known")).agg(F.sum("known")).first()[0] or 0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), lambda r: r["block"]):
            row = next(rows)  # the block itself comes first
            pairs = _Pairs(row, shards, common)
            found = list(rows)
            n_words, n_pairs = (np.bincount(s, minlength=shards) for s in (pairs.word_shard, pairs.pair_shard))
            counts = np.zeros(len(pairs.names), np.int64)
            counts[pairs.word] = np.concatenate([_numbers(r["counts"], n_words[r["shard"]], np.int64) for r in found])
            codes = np.concatenate([_numbers(r["codes"], n_pairs[r["shard"]], np.uint16) for r in found])
            alone = (counts + 1) / (n_learned + known + 1)
            after = np.empty(len(codes))
            after[pairs.order] = np.log10(_share(codes) + PRIOR / (counts[pairs.first] + PRIOR) * alone[pairs.second])
            starts = np.cumsum(pairs.sizes) - pairs.sizes
            sums = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64)[pairs.words], np.log10(alone)[pairs.words], after[pairs.place])]
            columns = [pa.array(row["ids"], pa.int64()), pa.array(pairs.sizes, pa.int64()), pa.array(sums[0]), pa.array(np.full(len(starts), n_learned)), *map(pa.array, sums[1:])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    together = blocks.withColumn("shard", F.lit(-1).cast("long")).unionByName(answers.drop("known"), allowMissingColumns=True)
    together = together.repartition("block").sortWithinPartitions("block", "shard")
    return together.mapInArrow(add_up, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
