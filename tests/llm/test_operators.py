"""Each corpus operator against brute force, on small rows with nulls, repeats and odd texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lathe.llm import exact_dedup, mixing, near_vectors, packing, personal_data, repeats, simhash, token_files, toxicity, warc
from lathe.llm.common import Scratch
from lathe.llm.tokens import WordEncoder, tokenizer_json

SCHEMA = "doc_id long, text string, source string, size int, digest string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents; ``size`` and ``digest`` clash with names that operators use."""
    r = random.Random(3)
    texts = [" ".join(r.choice("abcdefgh") * r.randint(1, 3) for _ in range(r.randint(1, 120))) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", texts[2][:200] + " " + texts[3], None, "", " \n\t ", "é　ß  x", "w " * 3_000]
    out = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "x") for i, t in enumerate(texts)]
    return out + [out[4], out[4], (None, texts[5], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_dedup(spark, docs, rows, empty):
    got = exact_dedup.label_duplicates(exact_dedup.DigestIndex.temporary(spark, 4), docs).collect()
    same = {}
    for i, t, *_ in rows:
        same.setdefault(t or "", []).append(i)
    texts = {i: t or "" for i, t, *_ in rows}
    assert len(got) == len(rows)
    for r in (r for r in got if r.doc_id is not None):
        ids = same[texts[r.doc_id]]
        assert (r.keep_id, r.group_size) == (max(i for i in ids if i is not None), len(ids))
    index = exact_dedup.DigestIndex.temporary(spark, 4)
    kept = exact_dedup.drop_duplicates(index, docs)
    assert kept.columns == docs.columns and sorted(r.text or "" for r in kept.collect()) == sorted(same)
    assert exact_dedup.drop_duplicates(index, docs).count() == 0
    assert exact_dedup.drop_duplicates(index, empty).count() == 0


def test_linked_codes_equal_brute_force():
    r = np.random.default_rng(1)
    base = r.integers(0, 2**63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << r.integers(0, 64, 40, dtype=np.uint64)) ^ np.uint64(5) for _ in range(6))]))
    near = np.bitwise_count(codes[:, None] ^ codes) <= 4
    label = np.arange(len(codes))
    while not np.array_equal(least := np.where(near, label, len(codes)).min(axis=1), label):
        label = least
    got = simhash.link_codes(codes, 4)
    assert len(set(got)) == len(set(label)) == len(set(zip(got.tolist(), label.tolist())))


def test_simhash(docs, rows, empty):
    got = simhash.near_duplicates(docs, 4, 4).collect()
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in got if r.doc_id is not None}
    label = {i: i for i in prints}
    for _ in prints:
        label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert all(r.component_id == label[r.doc_id] for r in got if r.doc_id is not None) and len(got) == len(rows)
    kept = simhash.drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


def test_mixing(docs, rows, empty):
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and {r.copies for r in got} <= {0, 1, 2}
    again = mixing.mix(docs.repartition(5)).collect()
    assert {(r.row_key, r.copies) for r in got} == {(r.row_key, r.copies) for r in again}
    assert mixing.take_mix(docs).count() == sum(r.copies for r in got)
    assert mixing.mix(empty).count() == 0


@pytest.mark.parametrize("sizes,weights", [((70, 20, 10), (0.7, 0.2, 0.1)), ((30, 60, 10), (0.3, 0.6, 0.1))])
def test_natural_proportions_keep_every_document(spark, sizes, weights):
    made = [(1_000 * k + i, "w " * 5, f"s{k}", 1, "x") for k, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string, _row_key int, _copies string")
    got = mixing.take_mix(docs, weights=weights, share=1.0)
    assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == sorted(made)


def test_sources_land_near_their_targets(spark):
    r = random.Random(8)
    made = [(i, "w " * int(r.paretovariate(0.8) * 5 % 4_000 + 1), r.choice([None, "a", "b", "c", "d"])) for i in range(600)]
    size = {}
    for _, t, s in made:
        size[s] = size.get(s, 0) + len(t) // 2
    order = [*sorted(s for s in size if s is not None), None]
    weight = dict(zip(order, [5, 2, 1, 5, 2]))
    total, capped = 1.5 * sum(size.values()), {}
    while True:  # sources above twice their size stop there, and the rest is shared again
        level = (total - sum(capped.values())) / sum(w for s, w in weight.items() if s not in capped)
        above = {s: 2 * size[s] for s in order if s not in capped and weight[s] * level > 2 * size[s]}
        if not above:
            break
        capped |= above
    rows = mixing.mix(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    source, taken = {i: s for i, _, s in made}, dict.fromkeys(order, 0)
    for row in rows:
        s = source[row["doc_id"]]
        assert row["source_size"] == size[s] and row["target"] == pytest.approx(capped.get(s, weight[s] * level)) and 0 <= row["copies"] <= 2
        taken[s] += row["size"] * row["copies"]
    assert all(abs(taken[s] - capped.get(s, weight[s] * level)) <= 0.01 * taken[s] for s in order)


def test_dedup_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a", "p", "q"), (2, "a", "r", "s")], "doc_id long, text string, _digest string, keep_id string")
    kept = exact_dedup.drop_duplicates(exact_dedup.DigestIndex.temporary(spark, 4), docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(2, "a", "r", "s")]


def test_balance_keeps_both_totals():
    r = np.random.default_rng(2)
    mass = r.integers(1, 500, 900)
    drawn = mixing.balance(mass, np.full(900, 0.37), r.random(900), land=True)
    assert set(drawn) <= {0.0, 1.0} and abs(drawn.sum() - 333) <= 2
    assert abs((drawn * mass).sum() / (0.37 * mass.sum()) - 1) < 0.01


def test_encoder_equals_tokenizer():
    encoder, r = WordEncoder(tokenizer_json(TOKENIZER)), random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "b1", "'s", "é", ".", "<|endoftext|>", "　", "\x1c", "foo", "\r\n"]
    for _ in range(3_000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing(docs, rows, empty):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = packing.pack(packing.cut(docs, TOKENIZER, 64, 2), 64).collect()
    texts, places = {i: t or "" for i, t, *_ in rows}, {}
    for r in got:
        ids = (tokenizer.encode(texts[r.doc_id] if r.doc_id is not None else rows[-1][1], add_special_tokens=False).ids + [2])[r.start : r.start + r.length]
        assert len(ids) == r.length <= 64 and zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert packing.pack(packing.cut(empty, TOKENIZER, 64, 2), 64).count() == 0


def best_fit_decreasing(lengths, capacity):
    open_ones = np.zeros(capacity + 1, np.int64)
    opened = 0
    for n in sorted(lengths, reverse=True):
        fits = np.flatnonzero(open_ones[n:])
        gap = n + int(fits[0]) if len(fits) else capacity
        opened += not len(fits)
        open_ones[gap] -= len(fits) > 0
        open_ones[gap - n] += 1
    return opened


@pytest.mark.parametrize("low,high,n", [(1, 1_023, 900), (200, 500, 900), (300, 400, 900), (20, 90, 2_000), (1, 1_023, 12_000)])
def test_packing_takes_few_sequences(spark, low, high, n):
    """At most 1 % more than best-fit decreasing over all pieces at once, also when they are packed in several groups."""
    lengths = np.random.default_rng(n).integers(low, high, n, endpoint=True).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, k, i) for i, k in enumerate(lengths)], packing.PIECES)
    packed = packing.pack(pieces, 1_024)
    assert packed.count() == n
    assert packed.select("sequence_id").distinct().count() <= 1.01 * best_fit_decreasing(lengths, 1_024) + 1


def test_token_files(spark, docs, rows):
    path, tokenizer, at = Scratch(spark, "test").path("tokens"), Tokenizer.from_file(TOKENIZER), 0
    token_files.write_tokens(docs, path, TOKENIZER, 0)
    texts = {i: t or "" for i, t, *_ in rows} | {None: rows[-1][1]}
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    for r in got:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


@pytest.mark.parametrize("largest", [0, 1, 5, 50_257, 2**32 - 1])
def test_block_round_trip(largest):
    ids = np.random.default_rng(1).integers(0, largest, 5_003, dtype=np.uint64, endpoint=True).astype("<u4")
    [(_, back)] = token_files.read_blocks(token_files.write_block([(1, len(ids), True)], ids) + b"\n")
    assert np.array_equal(back, ids)


@pytest.mark.parametrize("window", [35, 6, 1])
def test_repeats(docs, rows, empty, window):
    split = [words(t) for _, t, *_ in rows]
    seen = {}
    for w in split:
        for i in range(len(w) - window + 1):
            seen[tuple(w[i : i + window])] = seen.get(tuple(w[i : i + window]), 0) + 1
    want = []
    for (doc_id, *_), w in zip(rows, split):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        want.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in repeats.without_repeats(docs, window).collect())
    assert repeats.without_repeats(empty, window).count() == 0


def test_contexts_that_agree_in_part(spark):
    """Passages cut from one text at many places, between words that occur once; some stand there a hundred times."""
    r, fresh = random.Random(9), iter(range(10**6))
    source = [r.choice("abcdefghijklmnop") * r.randint(1, 4) for _ in range(300)]
    alone = lambda: [f"u{next(fresh)}" for _ in range(r.randint(1, 9))]
    texts = []
    for _ in range(150):
        at = r.randrange(260)
        texts.append(" ".join([*alone(), *source[at : at + r.randint(20, 60)], *alone()]))
    texts += [" ".join(source[40:90])] * 100
    split, seen = [t.split() for t in texts], {}
    for w in split:
        for i in range(len(w) - 34):
            seen[tuple(w[i : i + 35])] = seen.get(tuple(w[i : i + 35]), 0) + 1
    want = {k: len({j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}) for k, w in enumerate(split)}
    got = repeats.without_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), 35)
    assert dict(got.select("doc_id", "n_removed").collect()) == want


def test_near_vectors(spark):
    r = np.random.default_rng(5)
    base = r.normal(size=(30, 16))
    x = np.concatenate([base, base + 0.05 * r.normal(size=base.shape), base[:5]])
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16]
    table = spark.createDataFrame([*enumerate(x.tolist()), *enumerate(odd, len(x))], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_duplicates(table, 0.95).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(len(x), len(x) + 5))


def test_vectors_of_each_length_are_compared(spark):
    r = np.random.default_rng(7)
    rows = []
    for length in (3, 8, 20):
        base = r.normal(size=(40, length))
        rows += [*base.tolist(), *(2 * base + 1e-3).tolist()]
    got = {r.vec_id: r for r in near_vectors.near_duplicates(spark.createDataFrame([*enumerate(rows)], "vec_id long, embedding array<double>"), 0.99).collect()}
    for at in range(0, 240, 80):
        unit = np.array(rows[at : at + 80])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        reached = unit @ unit.T >= 0.99
        for _ in range(8):
            reached = reached @ reached
        links = [got[at + i].n_links for i in range(80)]
        assert sum(links) >= 0.9 * ((unit @ unit.T >= 0.99).sum() - 80)
        assert sum(got[at + i].component_id == at + int(np.argmax(reached[i])) for i in range(80)) >= 72


def test_warc(spark):
    """Made-up pages, one of them larger than a chunk."""
    large = "ö" * 1_500_000
    pages = [(1, "http://a/ b\n", "x" * 2_000), (2, None, "x" * 2_000), (3, "u", "WARC/1.1\r\n\r\n"), (4, "u", None), (5, "u", large), (6, "u", large), (None, "u", "")]
    path = Scratch(spark, "test").path("warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    refers = {1: 2, 5: 6}
    want = [(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if i in refers else "response", refers.get(i)) for i, _, h in pages]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in warc.read_archives(spark, path).collect())
    assert warc.read_archives(spark, path).columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def test_chunks_carry_the_digest_so_far(spark):
    """Made-up payloads of no, one and several chunks."""
    payloads = [None, "a" * warc.CHUNK, "ab" * warc.CHUNK + "é"]
    pages = spark.createDataFrame([*enumerate(payloads)], "page_id long, html string").selectExpr("*", "'u' AS url", "1 AS record", "'x' AS digest")
    got = sorted(map(tuple, warc.chunk_table(pages).select("page_id", "number", "last", "size", "digest", "data").collect()))
    want = []
    for i, payload in enumerate(payloads):
        raw = (payload or "").encode()
        for number, end in enumerate([*range(warc.CHUNK, len(raw), warc.CHUNK), len(raw)], 1):
            want.append((i, number, end == len(raw), end, hashlib.sha1(raw[:end]).hexdigest(), raw[(number - 1) * warc.CHUNK : end]))
    assert got == want and len(got) == 5


def test_warc_of_no_pages(spark):
    path = Scratch(spark, "test").path("warc")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_personal_data(spark, empty):
    """Made-up addresses and numbers."""
    texts = ["é a@b.c_d@e.f x", "1.2.3.4 and 1.2.3.400", "4111 1111 1111 1111", "call +49 (30) 1234567.", None, "9" * 5_000]
    found = personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = dict(found.select("doc_id", personal_data.listed(found["rule_spans"])).collect())
    assert got == {0: "email:2:7,email:7:13", 1: "ip:0:7", 2: "card:0:19", 3: "phone:5:21", 4: "", 5: ""}
    assert personal_data.find(empty).count() == 0


def test_personal_data_learns_from_every_known_span(spark, monkeypatch):
    """Made-up addresses, far more than one kind of format needs."""
    stored, store = {}, personal_data.Scratch.store
    monkeypatch.setattr(personal_data.Scratch, "store", lambda self, df, name, **o: stored.setdefault(name, store(self, df, name, **o)))
    texts = [" ".join(f"ann{i}x{j}@host.example.com" for j in range(100)) for i in range(150)]
    personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert stored["known-spans"].agg(F.sum("weight")).first()[0] == 15_000 + len(personal_data.OTHERS)


def test_personal_data_without_the_marks_of_rules(spark):
    """Made-up addresses and numbers; most phone numbers lack the country code."""
    r = random.Random(2)
    n = lambda k: "".join(r.choice("123456789") for _ in range(k))
    known = [f"{w} +49 {n(3)} {n(7)}" for w in ["call", "or", "from"] * 30] + [f"{w} ann{n(2)}@host{n(1)}.example.com" for w in ["mail", "or", "from"] * 30]
    known += [f"{w} {r.randrange(1, 255)}.{n(2)}.{n(2)}.{n(1)}" for w in ["host", "or", "from"] * 30]
    known += ["paid by card 4111 1111 1111 1111", "paid by card 5500 0000 0000 0004", "paid by card 4012 8888 8888 1881", "paid by card 4222 2222 2222 2220"] * 5
    known += [f"on {r.randrange(1990, 2030)}-0{n(1)}-1{n(1)} version {n(1)}.{n(2)}.{n(3)}.9{n(2)}" for _ in range(60)]
    open_ones = [f"call 0{n(3)} {n(7)}" for _ in range(300)] + ["mail eve12 [at] host3.example.com", "from 10[.]20[.]30[.]4", "paid by card 4111.1111.1111.1111", "on 2024-05-17", "version 2.14.330.999"]
    found = personal_data.find(spark.createDataFrame(list(enumerate(known + open_ones)), "doc_id long, text string"))
    got = dict(found.select("doc_id", personal_data.listed(found["all_spans"])).collect())
    got = [got[len(known) + i] for i in range(len(open_ones))]
    assert got[:300] == ["phone:5:17"] * 300
    assert got[300:] == ["email:5:33", "ip:5:21", "card:13:32", "", ""]


def test_toxicity(spark):
    """Made-up insults: a labelled word, a disguised one, and a quotation."""
    r = random.Random(1)
    plain = lambda: " ".join(r.choice(["river", "stone", "lamp", "green", "walks", "paper"]) for _ in range(30))
    rows = [(i, plain() + (" you grumblewit" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.learn(spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string"), spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    new = [plain() + " grumblewit", plain() + " grumblewjt", 'they wrote "grumblewit" once', plain(), "", None]
    scores = [x[0] for x in spark.createDataFrame([(t,) for t in new], "text string").coalesce(1).select(toxicity.score(model, F.col("text"))).collect()]
    assert [s >= 0.7 for s in scores] == [True, True, False, False, False, False]


def test_quotations_are_paired_over_the_whole_text():
    """Made-up speech around a made-up insult."""
    reader = toxicity.Reader(toxicity.Lexicon(["grumblewit"]))
    speech = "we walked along the river until the evening came and then we all went home again"
    abuse = [f'"{speech}" You grumblewit, don\'t come back', 'a 5" pipe, grumblewit, and "more"', "the dogs' grumblewit isn't 'here'"]
    reports = [f'"{speech} grumblewit {speech}"', "« grumblewit »", "„grumblewit“", "»grumblewit«", "she said 'you don't, grumblewit' twice"]
    assert [reader.counts(x) for x in abuse] == [(1, 0, 0)] * 3
    assert [reader.counts(x) for x in reports] == [(0, 0, 1)] * 5


def learn_from(spark, rows):
    """A toxicity model of (text, toxic) rows."""
    docs = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(rows)], "doc_id long, text string")
    return toxicity.learn(docs, spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, toxic int"))


def filler(r, n=30):
    return " ".join(r.choice(["river", "stone", "lamp", "green", "walks", "paper", "cloud", "seven"]) for _ in range(n))


def test_toxic_terms_may_stand_in_clean_texts(spark):
    """A made-up insult that clean texts quote often and use once."""
    r = random.Random(3)
    rows = [(filler(r) + " you grumblewit", 1) for _ in range(40)] + [(filler(r) + ' he wrote "grumblewit" there', 0) for _ in range(30)]
    rows += [(filler(r) + " grumblewit " + filler(r), 0)] + [(filler(r), 0) for _ in range(200)]
    model = learn_from(spark, rows)
    assert model.lexicon.match("grumblewit") == 0
    texts = spark.createDataFrame([(filler(r) + " you grumblewit",), (filler(r) + ' he wrote "grumblewit" there',)], "text string").coalesce(1)
    assert [x[0] >= 0.7 for x in texts.select(toxicity.score(model, F.col("text"))).collect()] == [True, False]


def test_rare_toxic_terms_are_learned(spark):
    """1,200 toxic texts, each with one of 100 made-up insults."""
    r = random.Random(4)
    insults = ["".join(r.choice("bcdfgklmnprstvz") + r.choice("aeiou") for _ in range(5)) for _ in range(100)]
    rows = [(filler(r) + " you " + insults[i % 100], 1) for i in range(1_200)] + [(filler(r), 0) for _ in range(4_800)]
    model = learn_from(spark, rows)
    assert [w for w in insults if model.lexicon.match(w) != 0] == []


def test_misspelled_terms():
    """Made-up misspellings of short terms and of word beginnings."""
    lexicon = toxicity.Lexicon(["idiot", "moron", "grumbl*"], frozenset(["moran"]))
    assert [lexicon.match(w) for w in ["idiiot", "morron", "id1ot", "grumbling", "grumnling", "moran", "river"]] == [1, 1, 1, 0, 1, None, None]


def edits_between(a, b):
    """Insertions, deletions, replacements and swaps of neighbours that turn ``a`` into ``b``."""
    d = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 1] + b[j - 2]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_term_matches_equal_plain_edit_distance():
    r = random.Random(6)
    word = lambda: "".join(r.choice("abc") for _ in range(r.randint(4, 8)))
    terms = sorted({word() for _ in range(8)} | {word() + "*" for _ in range(4)})
    lexicon, found = toxicity.Lexicon(terms), set()
    for w in {word() for _ in range(3_000)}:
        near = [edits_between(t, w) for t in terms if t[-1] != "*"]
        for t in (t[:-1] for t in terms if t[-1] == "*"):
            edits = min(edits_between(t[1:], w[1:i]) for i in range(1, len(w) + 1)) if w[0] == t[0] else 2
            near.append(edits if not edits or len(t) >= toxicity.FUZZY_LENGTH else 2)
        assert lexicon.match(w) == (min(near) if min(near) < 2 else None), w
        found.add(lexicon.match(w))
    assert found == {0, 1, None}
    assert [toxicity.Lexicon(["idiot"]).match(w) for w in ["idoit", "1diot", "ediot", "diot", "river"]] == [1, 1, 1, 1, None]


def test_common_words_near_a_term_are_no_misspellings(spark):
    """A made-up insult one letter from a word of clean texts."""
    r = random.Random(5)
    rows = [(filler(r) + " you stane", 1) for _ in range(40)] + [(filler(r), 0) for _ in range(200)]
    lexicon = learn_from(spark, rows).lexicon
    assert [lexicon.match(w) for w in ["stane", "staane", "stone"]] == [0, 1, None]
