"""The Merkle manifest against a tree built node by node."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lathe.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top, and for each leaf its siblings before and after it, from the leaf up."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, place):
            run = i - i % 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
        place = [i // 3 for i in place]
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [[1], [2], [4], [1, 3, 10, 28, 300], [0]])
def test_manifest_equals_a_tree_built_node_by_node(spark, sizes):
    r = random.Random(1)
    # Made-up rows; ``group``, ``path`` and ``row`` clash with names that the operator uses.
    rows = [(r.randrange(10**6), None if g == 1 else f"s{g}é" if g else "", "x", g, None) for g, n in enumerate(sizes) for _ in range(n)]
    rows += [(None, "", "x", 0, None)] * 2 if len(sizes) > 1 else []  # repeated rows without an id
    df = spark.createDataFrame(rows, "doc_id long, source string, group string, path int, row string")
    df = df.withColumn("leaf", merkle.row_digest(*map(F.col, ("doc_id", "source", "row"))))
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, source, *_ in rows:
        groups.setdefault(source, []).append((i is not None, i or 0, sha(text(i), text(source), "-")))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: tree([leaf for *_, leaf in sorted(groups[s])]) for s in order}
    root, upper = tree([own[s][0] for s in order]) if rows else (None, [])
    want = sorted(
        (leaf, own[s][0], root, path + above) for s, above in zip(order, upper) for (*_, leaf), path in zip(sorted(groups[s]), own[s][1])
    )
    got = merkle.manifest(df).withColumn("folded", merkle.folded(F.col("row.leaf"), F.col("path"))).collect()
    assert sorted((r["row"]["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) for r in got) == want
    assert all(r["folded"] == root for r in got)


def test_a_changed_row_does_not_verify(spark):
    df = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), merkle.row_digest(F.col("id")).alias("leaf"))
    rows = merkle.manifest(df)
    wrong = merkle.folded(merkle.row_digest(F.col("row.doc_id") + 1), F.col("path"))
    assert rows.where(wrong == F.col("root")).isEmpty()
