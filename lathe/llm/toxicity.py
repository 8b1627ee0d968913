"""Scoring documents for abuse with a learned lexicon and fuzzy matching.

``learn`` finds words and word beginnings that mark labelled toxic documents.
They form a trie; a word of a document matches when the trie has a path that
its Levenshtein automaton accepts, so misspelled terms are caught too. Each
match is read in its context: one inside quotation marks reports abuse rather
than being it, and is counted apart. A logistic model over these counts gives
the score.

Defined results: null, empty and term-free texts get the model's base score;
very long texts are read whole; rows repeated get equal scores; other columns
are no input of a score. Without toxic and clean examples every score is 0.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import Scratch

#: Labelled documents that a lexicon and its weights are learned from, at most about.
TRAINING_ROWS = 12_000
#: A term stands in so many toxic texts at least, and its deviance from an even spread
#: over toxic and clean texts is one that chance reaches about once in a million terms.
LEAST_TEXTS, DEVIANCE = 5, 24
SHORTEST, LONGEST = 4, 12
#: A term is so many times as frequent in toxic texts as in clean ones, outside quotations.
RATIO = 20
#: Words in a row by which near copies of a text are known.
SHINGLE = 4
#: Word beginnings of this length or more may be one edit away; shorter ones begin too many words.
FUZZY_LENGTH = 6
#: A word in so many clean texts is no misspelled term.
USUAL_TEXTS = 2
WORDS = re.compile(r"[^\W_]+")
#: Marks that open a quotation, with those that close it.
QUOTES = {'"': '"', "'": "'", "`": "`'", "“": "”", "”": "”", "„": "“”", "«": "»", "»": "«", "‘": "’", "‚": "‘’"}
MARKS = re.compile("[" + "".join(sorted({*QUOTES, *"".join(QUOTES.values())})) + "]")
#: Marks that open and close alike, or stand for something else; the characters beside them tell.
UNSURE = "\"'`”’"


def quoted_places(text: str) -> bytearray:
    """1 for each character inside a quotation that is opened and closed, else 0."""
    inside, opened = bytearray(len(text)), {}
    for m in MARKS.finditer(text):
        mark, i = m[0], m.start()
        before, after = text[i - 1 : i] or " ", text[i + 1 : i + 2] or " "
        closing = [o for o in opened if mark in QUOTES[o]]
        if closing and (mark not in UNSURE or not (before.isspace() or after.isalnum())):
            start = max(opened.pop(o) for o in closing)
            inside[start:i] = b"\1" * (i - start)
        elif mark in QUOTES and (mark not in UNSURE or not (before.isalnum() or after.isspace())):
            opened[mark] = i
    return inside


@dataclass
class Lexicon:
    """Terms in a trie; a term ending in ``*`` stands for all words that begin so.

    ``usual`` holds the words that are an edit from a term but common in clean texts.
    """

    terms: list[str]
    usual: frozenset[str] = frozenset()
    trie: dict = field(init=False)

    def __post_init__(self):
        self.trie = {}
        for term in self.terms:
            node = self.trie
            for c in term.rstrip("*"):
                node = node.setdefault(c, {})
            node["*" if term[-1] == "*" else ""] = len(term.rstrip("*"))

    def __reduce__(self):
        return Lexicon, (self.terms, self.usual)  # the trie of a long word is too deep to be pickled

    def match(self, word: str) -> int | None:
        """Edits between ``word`` and the nearest term (0 or 1), or None.

        An edit inserts, deletes or replaces a letter, or swaps two neighbours.
        Word beginnings keep their first letter, as they would meet other words.
        """
        best = None
        # A state of the word's Levenshtein automaton: characters read, edits made, whether at the first letter.
        todo = [(self.trie, 0, 0, False)]
        n = len(word)
        while todo:
            node, i, edits, first = todo.pop()
            if "*" in node:
                if not edits:
                    return 0
                if node["*"] >= FUZZY_LENGTH and not first:
                    best = 1
            if "" in node:
                total = edits + n - i
                if not total:
                    return 0
                if total == 1:
                    best = 1
            if i < n and (child := node.get(word[i])):
                todo.append((child, i + 1, edits, first))
            if not edits:
                first = not i
                if i < n:
                    todo.append((node, i + 1, 1, first))
                if i + 1 < n and word[i] != word[i + 1] and (swapped := node.get(word[i + 1], {}).get(word[i])):
                    todo.append((swapped, i + 2, 1, first))
                for c, child in node.items():
                    if len(c) == 1 and c != "*":
                        todo.append((child, i, 1, first))
                        if i < n and c != word[i]:
                            todo.append((child, i + 1, 1, first))
        return None if word in self.usual else best


@dataclass
class Model:
    lexicon: Lexicon
    weights: np.ndarray | None


class Reader:
    """Counts matches per text; remembers the words it has matched."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.seen, self.hits = lexicon, set(), {}

    def counts(self, text: str | None) -> tuple[float, float, float]:
        """(matches in plain context, of them misspelled, matches in quotation), each up to 3."""
        low = (text or "").lower()
        words = set(WORDS.findall(low))
        if len(self.seen) > 1_000_000:
            self.seen.clear()
        for w in words.difference(self.seen):
            if len(w) >= SHORTEST and (edits := self.lexicon.match(w)) is not None:
                self.hits[w] = edits
        self.seen |= words
        plain = misspelled = quoted = 0
        if found := words & self.hits.keys():
            inside = quoted_places(low)
            for m in WORDS.finditer(low):
                if m[0] in found:
                    if inside[m.start()]:
                        quoted += 1
                    else:
                        plain += 1
                        misspelled += self.hits[m[0]]
        return min(plain, 3), min(misspelled, 3), min(quoted, 3)


def _plain_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, toxic, alike) for each word that a text holds outside quotations; near copies mostly share ``alike``."""
    for b in batches:
        for text, toxic in zip(b.column("text"), b.column("toxic").to_pylist()):
            low = (text.as_py() or "").lower()
            inside = quoted_places(low)
            words = [m[0] for m in WORDS.finditer(low) if not inside[m.start()]]
            alike = min((zlib.crc32(" ".join(words[i : i + SHINGLE]).encode()) for i in range(max(1, len(words) - SHINGLE + 1))), default=0)
            words = sorted({w for w in words if len(w) >= SHORTEST})
            columns = [pa.array(words, pa.string()), pa.array([toxic] * len(words), pa.int32()), pa.array([alike] * len(words), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "toxic", "alike"])


def _choose_terms(rows: list) -> list[str]:
    """Longest forms that still stand for what their beginnings stand for, without overlaps."""
    starts = {r["term"][:-1]: r["toxic"] for r in rows if r["term"].endswith("*")}
    words = {r["term"]: r["toxic"] for r in rows if not r["term"].endswith("*")}
    # The most uses that one longer form has of each beginning.
    longer: dict[str, int] = {}
    for start, n in starts.items():
        longer[start[:-1]] = max(n, longer.get(start[:-1], 0))
    for word, n in words.items():
        for i in range(SHORTEST, min(len(word), LONGEST) + 1):
            longer[word[:i]] = max(n, longer.get(word[:i], 0))
    chosen: set[str] = set()
    covered = lambda term, end: any(term[:i] in chosen for i in range(SHORTEST, end))
    for start in sorted(starts, key=len):
        if longer.get(start, 0) < 0.95 * starts[start] and not covered(start, len(start)):
            chosen.add(start)
    return sorted({start + "*" for start in chosen} | {w for w in words if not covered(w, len(w) + 1)})


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learn a lexicon and its weights from ``labels`` (doc_id, toxic 0/1).

    About ``TRAINING_ROWS`` labelled documents are read, chosen by a hash of
    their id, so the model is the same on every run.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    part = min(1.0, TRAINING_ROWS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < part * 1_000_000)
    sample = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).join(F.broadcast(chosen), "doc_id")
    # Copies would make the words of one document look telling.
    scratch = Scratch(docs.sparkSession, "toxicity")
    sample = scratch.store(sample.groupBy("text").agg(F.max("toxic").cast("int").alias("toxic")), "sample")  # TRAINING_ROWS rows
    known = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = known.get(1, 0), known.get(0, 0)
    if not n_toxic or not n_clean:
        return Model(Lexicon([]), None)
    of_word = sample.mapInArrow(_plain_words, "word string, toxic int, alike long").distinct()
    of_word = of_word.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    of_word = scratch.store(of_word, "words")
    starts = F.transform(F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST))), lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit("*")))
    terms = of_word.select("toxic", "clean", F.explode(F.concat(F.array("word"), starts)).alias("term"))
    terms = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((n_clean + 1) / (n_toxic + 1))
    share = n_toxic / (n_toxic + n_clean)
    deviance = F.expr(f"2 * (toxic * ln(toxic / (toxic + clean) / {share}D) + if(clean = 0, 0, clean * ln(clean / (toxic + clean) / {1 - share}D)))")
    telling = terms.where(F.col("toxic") >= LEAST_TEXTS).where((ratio >= RATIO) & (deviance >= DEVIANCE))
    exact = Lexicon(_choose_terms(telling.collect()))

    def misspelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            near = [w for w in b.column("word").to_pylist() if exact.match(w) == 1]
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.string())], ["word"])

    usual = of_word.where(F.col("clean") >= USUAL_TEXTS).select("word").mapInArrow(misspelled, "word string")
    lexicon = Lexicon(exact.terms, frozenset(r["word"] for r in usual.collect()))

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(lexicon)
        for p in parts:
            rows = [reader.counts(t) for t in p["text"]]
            yield pd.DataFrame({"x": [list(map(float, r)) for r in rows], "y": p["toxic"]})

    counted = sample.mapInPandas(read, "x array<double>, y int").groupBy("x", "y").count().collect()
    return Model(lexicon, _fit(np.array([r["x"] for r in counted]), np.array([r["y"] for r in counted]), np.array([r["count"] for r in counted], float)))


def _inputs(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x[:, 0] > 0, x])


def _fit(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray | None:
    """Logistic weights by Newton steps, lightly held towards 0."""
    if len(set(y.tolist())) < 2:
        return None
    z = _inputs(x)
    w, hold = np.zeros(z.shape[1]), np.eye(z.shape[1]) * 0.1
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (n * p * (1 - p))[:, None]).T @ z + hold, z.T @ (n * (y - p)) - hold @ w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            return w
    raise RuntimeError("the toxicity weights did not converge")


def score(model: Model, text: Column) -> Column:
    """The chance, from 0 to 1, that a text would be labelled toxic."""

    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(model.lexicon)
        for p in parts:
            if model.weights is None or not len(p):
                yield pd.Series(np.zeros(len(p)))
                continue
            x = np.array([reader.counts(t) for t in p], float)
            yield pd.Series(1 / (1 + np.exp(-_inputs(x) @ model.weights)))

    return F.pandas_udf(run, "double")(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with the columns of ``docs``."""
    return docs.where(score(learn(docs, labels, text_col=text_col), docs[text_col]) < threshold)
