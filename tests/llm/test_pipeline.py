"""The corpus pipeline from documents to packed sequences, on rows that the test makes."""

from __future__ import annotations

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, rows, labels=()):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_keeps_one_of_each_text_and_packs_it(spark, tmp_path):
    # Made-up documents: distinct ones, an exact copy, a row repeated whole, an empty and a null text, a null source.
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(12)]
    rows = [(i, t, "en", None if i == 3 else f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    rows += [(20, texts[0], None, "s0", None), rows[5], (21, "", "en", "s1", 0), (22, None, None, None, None)]
    folder, docs = write(spark, tmp_path, rows, [(i, 1, 0) for i in range(12)]), spark.createDataFrame(rows, DOCUMENTS)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")], name
    kept = [r["text"] or "" for r in docs.collect()]
    assert sorted(kept) == sorted([*texts, ""])
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p["doc_id"] for p in pieces} <= {r[0] for r in rows}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 1024


def test_pipeline_of_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [])).isEmpty()
