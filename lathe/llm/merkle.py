"""A Merkle manifest of a dataset, so that any row can be proved unchanged.

Every row is a leaf. The leaves of a group (such as a source) stand in order,
and runs of ``FAN_OUT`` neighbours are hashed to their parent, level by level,
until one digest is left; the groups' digests are then joined in the same way
to one root. A row's path lists its siblings on the way up: with it and the
root alone, the row can be checked without reading any other.

Each level is one pass of lag and lead windows: columns at fixed offsets,
masked by a node's slot in its run and by the run's length, are its siblings,
and the first node of each run hashes the parent. Windows cover a few hundred
neighbours, so a group of any size is spread over all tasks.

Defined results: null groups form a group of their own, which comes first; null
ids come first within their group; equal ids stand in the order of their
leaves; a last run may be short, and one node alone is hashed again while its
group has more; a group of one row is its own top. An empty table gives no
rows. Columns of the input may have any names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.llm.common import Scratch

#: Nodes hashed to one parent.
FAN_OUT = 3
#: Neighbours that share a window; a power of FAN_OUT, so that no run is cut.
WINDOW_NODES = FAN_OUT**5


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """A leaf: each value as its length in bytes, a colon and its text, or ``-`` if it is null."""

    def named(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(named, values))


def _numbered(scratch: Scratch, rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` and ``total``: position within ``group`` by ``order``, and the group's size.

    Rows are sorted in ranges, so no task holds a whole group; only the number
    of rows per group and range is summed up across them.
    """
    keys = [F.col(c).asc_nulls_first() for c in ["group", *order]]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row_no", F.monotonically_increasing_id())
    dealt = scratch.store(dealt.withColumn("range", F.shiftright("row_no", 33)), "sorted")
    ranges = dealt.groupBy("group", "range").agg(F.min("row_no").alias("first"), F.count(F.lit(1)).alias("n"))
    of_group = Window.partitionBy("group")
    before = F.sum("n").over(of_group.orderBy("range")) - F.col("n")
    ranges = ranges.select("group", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(of_group).alias("total"))
    placed = dealt.join(ranges, ["group", "range"]).withColumn("place", F.col("row_no") + F.col("shift"))
    return placed.drop("row_no", "range", "shift")


def _levels(scratch: Scratch, nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels with their nodes' siblings, and the top of each group, from (group, place, total, digest, ...)."""
    levels, left_over = [], nodes.agg(F.max("total")).first()[0] or 1
    while left_over > 1:
        near = Window.partitionBy("group", F.floor(F.col("place") / WINDOW_NODES)).orderBy("place")
        slot = F.pmod("place", F.lit(FAN_OUT))
        before = [F.when(slot >= k, F.lag("digest", k).over(near)).otherwise("") for k in range(FAN_OUT - 1, 0, -1)]
        after = [
            F.when((slot + k < FAN_OUT) & (F.col("place") + k < F.col("total")), F.lead("digest", k).over(near)).otherwise("")
            for k in range(1, FAN_OUT)
        ]
        level = scratch.store(nodes.withColumn("before", F.concat(*before)).withColumn("after", F.concat(*after)), "level")
        levels.append(level)
        parent = F.when(F.col("total") > 1, digest("digest", "after")).otherwise(F.col("digest"))
        nodes = level.where(F.pmod("place", F.lit(FAN_OUT)) == 0).select(
            "group",
            F.floor(F.col("place") / FAN_OUT).alias("place"),
            F.ceil(F.col("total") / FAN_OUT).alias("total"),
            parent.alias("digest"),
        )
        left_over = -(-left_over // FAN_OUT)
    return levels, nodes


def _with_paths(levels: list[DataFrame], tops: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes``, the lowest level, with what ``tops`` says of their group and their own steps put before its ``path``."""
    if not levels:
        return nodes.join(tops, "group")
    known = tops.withColumn("above", F.lit(0).cast("long"))
    for level in reversed(levels):
        step = F.array(F.struct("before", "after"))
        path = F.when(F.col("total") > 1, F.concat(step, "path")).otherwise(F.col("path"))
        joined = level.withColumn("above", F.floor(F.col("place") / FAN_OUT)).join(known, ["group", "above"]).withColumn("path", path)
        known = joined.select("group", F.col("place").alias("above"), "subroot", "root", "path")
    return joined


def manifest(leaves: DataFrame, leaf_col: str = "leaf", group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """(row, subroot, root, path) per row of ``leaves``.

    ``row`` holds the row's own columns, ``subroot`` is its group's digest and
    ``root`` that of the dataset. ``path`` lists, from the leaf up, the digests
    that stand ``before`` and ``after`` its ancestor in each run.
    """
    scratch = Scratch(leaves.sparkSession, "merkle")
    # A prefix keeps the null group apart from the empty one, and before it.
    group = F.coalesce(F.concat(F.lit("="), leaves[group_col].cast("string")), F.lit(""))
    rows = leaves.select(
        F.struct(*[leaves[c] for c in leaves.columns]).alias("row"), group.alias("group"), leaves[id_col].alias("id"), leaves[leaf_col].alias("digest")
    )
    nodes = scratch.store(_numbered(scratch, scratch.store(rows, "leaves"), ["id", "digest"]), "numbered")
    levels, subroots = _levels(scratch, nodes)
    subroots = scratch.store(subroots.select("group", F.col("digest").alias("subroot")), "subroots")
    groups = subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("subroot").alias("digest"))
    groups = scratch.store(_numbered(scratch, groups, ["name"]), "groups")
    upper, root = _levels(scratch, groups)
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    whole = root.select("group", F.lit("").alias("subroot"), F.col("digest").alias("root"), no_steps.alias("path"))
    tops = _with_paths(upper, whole, groups).select(F.col("name").alias("group"), "root", "path").join(subroots, "group")
    return _with_paths(levels, scratch.store(tops, "tops"), nodes).select("row", "subroot", "root", "path")


def siblings(path: Column) -> Column:
    """All digests of a path as one text."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda below, s: digest(s["before"], below, s["after"]))
