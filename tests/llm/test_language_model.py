"""Text likelihoods against counts kept in dictionaries, and Elias-Fano sequences against arrays."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lathe.llm import language_model


def tokens(text):
    return (text or "").encode().lower().split() + [b"\n"]


@pytest.mark.parametrize("shard,block", [(1_000_000, 1_000_000), (200, 500)])
def test_scores_equal_counting(spark, monkeypatch, shard, block):
    monkeypatch.setattr(language_model, "SHARD_WORDS", shard)  # small shards: common words are spread over several
    monkeypatch.setattr(language_model, "BLOCK_WORDS", block)
    r = random.Random(6)
    words = [f"W{i}é" for i in range(80)]
    texts = [" ".join(r.choices(words, weights=[1 / (i + 1) for i in range(80)], k=r.randint(0, 60))) for _ in range(120)]
    texts += [None, "", "\t\n", "new words only", "w0é " * 900, texts[3], texts[3]]
    rows = [(i, t, "x", 1, i % 4 > 0) for i, t in enumerate(texts)] + [(None, texts[0], "x", 1, None)]
    single, pairs = Counter(), Counter()
    for _, t, *_, learned in rows:
        if learned:
            single.update(tokens(t))
            pairs.update(zip([b"\n", *tokens(t)], tokens(t)))
    total, prior = sum(single.values()), language_model.PRIOR
    p = lambda w: (single[w] + 1) / (total + len(single) + 1)
    want = {}
    for i, t, *_ in rows:
        w = tokens(t)
        after = sum(math.log10((pairs[v, x] + prior * p(x)) / (single[v] + prior)) for v, x in zip([b"\n", *w], w))
        want[i] = (len(w), sum(single[x] > 0 for x in w), total, sum(math.log10(p(x)) for x in w), after)
    docs = spark.createDataFrame(rows, "doc_id long, text string, names string, shard int, learn boolean").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in language_model.score(docs, F.col("learn")).collect()}
    assert got.keys() == want.keys()
    for i, row in want.items():
        assert got[i][:3] == row[:3] and got[i][3] == pytest.approx(row[3])
        assert got[i][4] == pytest.approx(row[4], abs=2e-4 * row[0])  # probabilities are quantised


def test_nothing_learned_and_nothing_to_score(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = language_model.score(docs, F.lit(False)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (3, 0, 0, 0, 0)
    assert language_model.score(docs.limit(0), F.lit(True)).isEmpty()


@pytest.mark.parametrize("top", [1, 50, 10**9, 2**63])
def test_elias_fano_finds_successors(top):
    r = random.Random(top)
    values = np.array(sorted({r.randrange(top) for _ in range(500)}), np.uint64)
    sequence, places = language_model.EliasFano(values).ready(), np.arange(len(values))
    assert np.array_equal(sequence.at(places), values)
    wanted = np.array([r.randrange(top) for _ in range(300)], np.uint64)
    first, end = np.zeros(300, np.int64), np.full(300, len(values))
    assert np.array_equal(sequence.successor(wanted, first, end), np.searchsorted(values, wanted))
