"""Spelling variants against edits tried one by one."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lathe.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("tile", [1_000, 2])
def test_variants_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    r = random.Random(2)
    # Made-up words of few letters, so that many are near each other, and texts with odd characters.
    words = ["".join(r.choice("abé") for _ in range(r.randint(5, 8))) for _ in range(150)] + ["a" * 300, "a" * 301]
    texts = [" ".join(r.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=60)) for _ in range(60)]
    texts += [None, "", "¿ 12 _ \n", "ABÉabab,ÀÀÀÀÀÀ;" * 6, " ".join(words[-2:]) + " " + words[-1], texts[0], texts[0]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    counts = Counter()
    for t in texts:
        run = ""
        for c in (t or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            elif run:
                counts[run] += 1
                run = ""
    n = {w: k for w, k in counts.items() if len(w) >= 6 and k >= 2}
    near = {w: [v for v in n if v != w and one_edit(v, w)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), k, len(near[w]), n.get(form.get(w))) for w, k in n.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int")
    got = [tuple(r) for r in spelling.variants(docs, least_count=2, ratio=2).collect()]
    assert len(got) == len(want) and set(got) == want and len(form) > 10


def test_no_documents_have_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
