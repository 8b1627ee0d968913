"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by the order of its nearest pivots, reference vectors
drawn from the table. Every two pivots have a list, of the vectors that have
both among their first ones (``RANKS`` says which places count). Vectors that
meet in a list are compared by cosine, in the first list that they share, so
each pair counts once. Equal vectors are one entry with a number.

The number of pivots grows with the square root of the table, and that of
lists with the table, so lists stay short while each vector stands in the same
few. Pivots that are near-duplicates of others are left out; a large group of
near copies would otherwise fill the order with pivots that tell nothing apart.
Lists that are long all the same are searched in pages of ``PAGE_ROWS``, each
page against each, so a list of any length is searched whole. Links can be
missed only where two close vectors share no list; none is reported below the
threshold.

Defined results: vectors that are null, empty, zero, or hold null or
non-finite components link with nothing; vectors link with those of their own
length only. Component ids are least vector ids, nulls aside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import Scratch, map_sorted_groups
from lathe.llm.graph import components, merge_sets

#: Least number of pivots for vectors of one length, and pivots per square root of their number.
PIVOTS, PIVOTS_PER_ROOT = 256, 1
#: Places, in the order of nearest pivots, whose two pivots name a list.
RANKS = [(i, j) for j in range(6) for i in range(j) if i + j < 6]
PAGE_ROWS = 2_000
STRIP = 256


def _as_bytes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vec): components as doubles, null for vectors that can't be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for v in b.column(1):
                x = np.array(v.as_py() or [], float)  # null components become NaN
                out.append(x.tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(out, pa.binary())], ["vec_id", "vec"])

    return vectors.select(vectors[id_col].cast("long"), vectors[vector_col]).mapInArrow(run, "vec_id long, vec binary")


def _unit(vecs: list[bytes] | np.ndarray) -> np.ndarray:
    x = np.frombuffer(b"".join(vecs), float).reshape(len(vecs), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _pivots(entries: DataFrame, threshold: float) -> dict[int, np.ndarray]:
    """Unit vectors drawn from the table, by the vectors' size in bytes; the only vectors that the driver reads."""
    sizes = {r["size"]: r["count"] for r in entries.groupBy(F.octet_length("vec").alias("size")).count().collect()}
    wanted = {size: max(PIVOTS, int(PIVOTS_PER_ROOT * n**0.5)) for size, n in sizes.items()}
    share = F.create_map(*[F.lit(x) for size, n in sizes.items() for x in (size, min(1.0, wanted[size] / n))]) if sizes else F.lit(None)
    place = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 40)) / float(1 << 40)
    drawn = entries.where(place <= share[F.octet_length("vec")]).select("node", "vec").collect() if sizes else []
    out: dict[int, list[np.ndarray]] = {}
    for r in sorted(drawn, key=lambda r: r["node"]):
        out.setdefault(len(r["vec"]), []).append(bytes(r["vec"]))
    for size, vecs in out.items():
        unit = _unit(vecs)
        kept = np.ones(len(unit), bool)
        for i in range(1, len(unit)):
            kept[i] = not (unit[:i][kept[:i]] @ unit[i] >= threshold).any()
        out[size] = unit[kept]
    return out


def _listed(entries: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """One row per entry and list: list, node, n, vec, near (its lists, ascending)."""
    before = dict(zip(pivots, np.cumsum([0, *[len(p) ** 2 for p in pivots.values()]]).tolist()))
    shared = entries.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            vecs = np.array([*b.column(2).to_pylist(), None], object)[:-1]
            size = np.array([len(v) for v in vecs], np.int64)
            for own_size, reference in shared.value.items():
                keep = np.flatnonzero(size == own_size)
                for at in range(0, len(keep), 1_000):
                    own = keep[at : at + 1_000]
                    order = np.argsort(-(_unit(vecs[own]) @ reference.T), axis=1, kind="stable")
                    ranks = [r for r in RANKS if r[1] < len(reference)] or [(0, 0)]
                    pairs = [np.sort(order[:, r], axis=1) for r in map(list, ranks)]
                    near = np.sort(np.stack([before[own_size] + p[:, 0] * len(reference) + p[:, 1] for p in pairs], axis=1), axis=1).astype("<i8")
                    rows = pa.array(np.repeat(own, near.shape[1]))
                    lists = pa.array([n.tobytes() for n in near for _ in range(near.shape[1])], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(near.ravel()), b.column(0).take(rows), b.column(1).take(rows), b.column(2).take(rows), lists], ["list", "node", "n", "vec", "near"]
                    )

    return entries.select("node", "n", "vec").mapInArrow(run, "list long, node long, n long, vec binary, near binary")


def _search(threshold: float):
    """Counts links of each vector of a list page, or between two pages, and joins linked ones."""

    def search(group: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        unit, n, page = _unit(group["vec"]), group["n"], group["page"]
        near = np.frombuffer(b"".join(group["near"]), "<i8").reshape(len(n), -1)
        links, parent = np.zeros(len(n), np.int64), np.arange(len(n))
        between = group["low"][0] != group["high"][0]
        for at in range(0, len(n), STRIP):
            a, b = np.nonzero(unit[at : at + STRIP] @ unit[at:].T >= threshold)
            a, b = a + at, b + at
            wanted = (a < b) & ((page[a] != page[b]) if between else True)
            a, b = a[wanted], b[wanted]
            same = (near[a][:, :, None] == near[b][:, None, :]).any(axis=2)
            first = near[a, same.argmax(axis=1)] if len(a) else a
            wanted = same.any(axis=1) & (first == group["list"][0])
            a, b = a[wanted], b[wanted]
            links += np.bincount(a, n[b], len(n)).astype(np.int64) + np.bincount(b, n[a], len(n)).astype(np.int64)
            parent = merge_sets(parent, a, b)
        found = links > 0
        return {"a": group["node"][found], "b": group["node"][parent][found], "links": links[found]}

    return search


def near_duplicates(vectors: DataFrame, threshold: float, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) per vector, linking cosines of ``threshold`` or more."""
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    rows = scratch.store(_as_bytes(vectors, id_col, vector_col).withColumn("node", F.xxhash64("vec")), "vectors")
    entries = rows.where("vec IS NOT NULL").groupBy("node").agg(F.first("vec").alias("vec"), F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("least_id"))
    entries = scratch.store(entries, "entries")
    listed = scratch.store(_listed(entries, _pivots(entries, threshold)), "lists")
    long = listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PAGE_ROWS).alias("pages")).where("pages > 1")
    long = scratch.store(long, "long-lists")  # as a table of known size, seldom with any rows
    paged = listed.join(long, "list", "left").withColumn("pages", F.coalesce("pages", F.lit(1).cast("long"))).withColumn("page", F.pmod("node", "pages"))
    paged = paged.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pages") - 1)))
    paged = paged.withColumn("low", F.least("page", "other")).withColumn("high", F.greatest("page", "other")).drop("other", "pages")
    found = scratch.store(map_sorted_groups(paged, ["list", "low", "high"], _search(threshold), "a long, b long, links long", order=("node",)), "links")
    sets = components(scratch, found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = entries.select("node", "n", "least_id").join(counts, "node", "left").join(sets, "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    named = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = joined.join(named, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    out = rows.select("vec_id", F.when(F.col("vec").isNotNull(), F.col("node")).alias("node")).join(labels, "node", "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
