"""Random-forest classification, k-fold cross-validation and resumable grid search.

Trees grow level by level, all trees of a forest (and of all folds of a
cross-validation) together: every task counts the classes of its rows per open
node, candidate feature and bin, the counts are added up per tree, and the best
split of each node is chosen from them. Only splits reach the driver.

How often a tree draws a row is a function of the row's content, the tree and
the seed, and so is a node's choice of features. Counts are whole numbers, so
the same rows and seed give the same trees however the rows are laid out and
however many tasks (``partitions``) take part.

A tree cut off at a smaller depth is the tree of that depth, and the first
trees of a forest are a smaller forest. A grid search therefore grows one
forest for each number of bins and impurity, and reads all other settings off
it. Finished candidates are written to ``<resume_dir>/<id>``, so that a
restarted search skips them.

Labels are indexed by falling frequency (most frequent value -> 0.0, ties by
ascending value), the index being fitted on all rows before any split.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators.evaluation import f1_from_counts
from lathe.operators.tables import path_exists


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 5
    max_depth: int = 3
    impurity: str = "gini"
    max_bins: int = 32
    feature_subset: int = 5
    seed: int = 55043


BASELINE = ForestParams()

# The tuning grid: max_bins x num_trees x max_depth x impurity, in this order.
GRID_MAX_BINS = [25, 31]
GRID_NUM_TREES = [20, 60]
GRID_MAX_DEPTH = [5, 10]
GRID_IMPURITY = ["entropy", "gini"]

#: Rows, drawn by a hash of their content, from which split points are taken.
SPLIT_SAMPLE = 20_000
#: About how many counts a task holds at a time; with more open nodes, a level takes several passes.
HELD_COUNTS = 16_000_000
#: Rows that a task works on at a time.
BLOCK_ROWS = 32_768
#: Steps down a tree that look at all rows for each node; with more nodes it is faster to look up each row's node.
WHOLE_STEPS = 6


def default_grid(base: ForestParams = BASELINE) -> list[ForestParams]:
    return [
        ForestParams(nt, md, imp, mb, base.feature_subset, base.seed)
        for mb, nt, md, imp in itertools.product(GRID_MAX_BINS, GRID_NUM_TREES, GRID_MAX_DEPTH, GRID_IMPURITY)
    ]


def label_index(df: DataFrame, column: str) -> DataFrame:
    """(value, n, label): label 0.0 for the most frequent value, ties by ascending value."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.collect()  # one row per class
    ordered = sorted(rows, key=lambda r: (-r["n"], r["value"]))
    spark = df.sparkSession
    return spark.createDataFrame(
        [(float(r["value"]), int(r["n"]), float(i)) for i, r in enumerate(ordered)],
        f"{column} double, n bigint, label double",
    )


def label_mapping(index: DataFrame, column: str) -> dict[float, float]:
    return {float(r[column]): float(r["label"]) for r in index.collect()}


def with_label(df: DataFrame, column: str, mapping: dict[float, float]) -> DataFrame:
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn("label", F.try_element_at(lookup, F.col(column).cast("double")))


def training_rows(df: DataFrame, features: list[str], fold_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """(x, label, fold, n, key): distinct examples with their number, dealt to ``partitions`` tasks.

    ``df`` has ``label`` and ``features``; ``key`` names an example by its content.
    """
    fold = F.col(fold_col) if fold_col else F.lit(0)
    rows = df.select(F.array(*[F.col(f).cast("double") for f in features]).alias("x"), F.col("label").cast("int"), fold.cast("int").alias("fold"))
    rows = rows.groupBy("x", "label", "fold").agg(F.count(F.lit(1)).alias("n")).withColumn("key", F.xxhash64("x", "label"))
    return rows.repartition(partitions or df.sparkSession.sparkContext.defaultParallelism, "key")


def _hashed(*parts: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of whole numbers, element by element."""
    h = np.uint64(0x243F6A8885A308D3)
    with np.errstate(over="ignore"):
        for p in parts:
            h = (h ^ np.asarray(p).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            h = h ^ (h >> np.uint64(32))
    return h


def _unit(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(float) + 0.5) / 2.0**53


@cache
def _poisson(mean: float) -> np.ndarray:
    """The chances of drawing at most 0, 1, 2, ... times."""
    chance = np.exp(np.array([-mean]))
    total = [chance]
    for k in range(1, 200):
        chance = chance * mean / k
        total.append(total[-1] + chance)
    return np.concatenate(total)


def draws(key: np.ndarray, n: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree draws each example: Poisson with mean ``n``, the example's number of copies."""
    u = _unit(_hashed(key, tree, seed))
    out = np.zeros(len(key), np.int64)
    many = n > 30
    if many.any():  # nearly normal
        z = np.sqrt(-2 * np.log(u[many])) * np.cos(2 * np.pi * _unit(_hashed(key[many], tree, seed, 1)))
        out[many] = np.maximum(0, np.rint(n[many] + np.sqrt(n[many]) * z)).astype(np.int64)
    for copies in np.flatnonzero(np.bincount(n[~many])):
        few = np.flatnonzero(n == copies)
        chances = _poisson(float(copies))
        own = u.take(few)
        times = np.zeros(len(few), np.int64)
        for c in chances[:6]:  # a search for each row takes longer
            times += own >= c
        rare = np.flatnonzero(times == 6)
        times[rare] = np.searchsorted(chances, own[rare], "right")
        out[few] = times
    return out


def candidates(nodes: np.ndarray, tree: int, seed: int, features: int, subset: int) -> np.ndarray:
    """The features that each node may split on, one row per node."""
    h = _hashed(nodes[:, None], np.arange(features)[None, :], tree, seed, 2)
    return np.argsort(h, axis=1, kind="stable")[:, : min(subset, features)].copy()  # else all features stay in memory


def split_points(rows: DataFrame, n_rows: int, max_bins: list[int]) -> dict[int, list[np.ndarray]]:
    """For each number of bins, the ascending values between which each feature may be cut."""
    share = min(1.0, SPLIT_SAMPLE / max(1, n_rows))
    drawn = rows.where(F.pmod(F.xxhash64("key", F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The outer form adds no filter on the whole array, for which Spark's planning can take all memory.
    counts = drawn.select("n", F.posexplode_outer("x").alias("feature", "value")).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    counts = counts.toPandas().dropna(subset=["feature"]).sort_values(["feature", "value"])  # at most SPLIT_SAMPLE values per feature
    out: dict[int, list[np.ndarray]] = {b: [] for b in max_bins}
    for f in range(int(counts["feature"].max()) + 1 if len(counts) else 0):
        own = counts[counts["feature"] == f]
        values, n = own["value"].to_numpy(float), own["n"].to_numpy()
        between = (values[:-1] + values[1:]) / 2
        for b in max_bins:
            if len(between) >= b:
                at = np.searchsorted(np.cumsum(n), n.sum() * np.arange(1, b) / b)
                out[b].append(between[np.unique(np.minimum(at, len(between) - 1))])
            else:
                out[b].append(between)
    return out


def _examples(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """The bins of the rows' feature values, and their other columns, a block of rows at a time."""
    small = np.min_scalar_type(max(map(len, cuts), default=0) + 1)
    held: list[pa.RecordBatch] = []

    def block() -> tuple[np.ndarray, dict[str, np.ndarray]]:
        table = pa.Table.from_batches(held).combine_chunks()
        x = table["x"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        bins = np.stack([np.searchsorted(c, x[:, f]).astype(small) for f, c in enumerate(cuts)], axis=1)
        return bins, {n: table[n].to_numpy() for n in table.column_names if n != "x"}

    for b in batches:
        for start in range(0, b.num_rows, BLOCK_ROWS):
            held.append(b.slice(start, BLOCK_ROWS))
            if sum(h.num_rows for h in held) >= BLOCK_ROWS:
                yield block()
                held.clear()
    if held:
        yield block()


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def _impurity(counts: np.ndarray, kind: str) -> np.ndarray:
    """Impurity of class counts along the first axis."""
    p = counts / np.maximum(counts.sum(axis=0), 1)
    if kind == "gini":
        return 1 - (p * p).sum(axis=0)
    return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=0)


@dataclass
class Forest:
    """Trees as arrays by tree and node; node 1 is the root, nodes 2i and 2i + 1 are below node i.

    ``feature`` is -1 at a leaf; values up to ``cut`` go to node 2i. ``counts``
    holds the drawn examples of each class that reached a node, and ``gain``
    the impurity that its split removes times their number.
    """

    feature: np.ndarray
    cut: np.ndarray
    counts: np.ndarray
    gain: np.ndarray

    def walk(self, x: np.ndarray, tree: int, steps: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each step of the rows ``x`` down a tree: the features decided on (-1: none) and the nodes reached."""
        node = np.ones(len(x), np.int64)
        for _ in range(self.feature.shape[1].bit_length() - 2 if steps is None else steps):
            f = self.feature[tree, node]
            below = 2 * node + (x[np.arange(len(x)), f] > self.cut[tree, node])
            node = np.where(f >= 0, below, node)
            yield f, node

    def shares(self) -> np.ndarray:
        """The classes' shares at each node."""
        return self.counts / np.maximum(self.counts.sum(axis=-1, keepdims=True), 1)

    def importances(self, features: int) -> np.ndarray:
        """Each feature's part of the impurity removed, averaged over the trees that split at all."""
        gains = np.stack([np.bincount(f[f >= 0], g[f >= 0], features) for f, g in zip(self.feature, self.gain)])
        gains = gains[gains.sum(axis=1) > 0]
        return (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0) if len(gains) else np.zeros(features)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest as a table, one row per node."""
        reached = self.counts.sum(axis=-1) > 0
        reached[:, 1] = True
        tree, node = np.nonzero(reached)
        columns = {"tree": tree, "node": node, "feature": self.feature[tree, node], "cut": self.cut[tree, node], "counts": self.counts[tree, node].tolist(), "gain": self.gain[tree, node]}
        ddl = "tree long, node long, feature long, cut double, counts array<long>, gain double"
        spark.createDataFrame(pd.DataFrame(columns), ddl).withColumns({"trees": F.lit(len(self.feature)), "nodes": F.lit(self.feature.shape[1])}).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Read a forest that ``save`` wrote."""
        rows = spark.read.parquet(path).toPandas()
        shape = (int(rows["trees"][0]), int(rows["nodes"][0]))
        out = cls(np.full(shape, -1), np.zeros(shape), np.zeros((*shape, len(rows["counts"][0])), np.int64), np.zeros(shape))
        at = rows["tree"].to_numpy(), rows["node"].to_numpy()
        out.feature[at], out.cut[at], out.gain[at], out.counts[at] = rows["feature"], rows["cut"], rows["gain"], np.stack(rows["counts"])
        return out


class Totals:
    """Sums of counts, in 4 bytes each for as long as they fit."""

    def __init__(self, sizes: np.ndarray):
        self.parts, self.bound = [np.zeros(n, np.uint32) for n in sizes], 0

    def add(self, counts: Iterator[np.ndarray], most: int) -> None:
        """Add one array to the beginning of each part; ``most`` is the largest count that they can hold."""
        self.bound += most
        if self.bound >= 1 << 32 and self.parts[0].dtype == np.uint32:
            self.parts = [part.astype(np.int64) for part in self.parts]
        for part, n in zip(self.parts, counts):
            part[: len(n)] += n.astype(part.dtype)


@dataclass
class OpenNodes:
    """Nodes that wait for a split, and the layout of their counts.

    Counts stand by tried feature, node, bin and class; a feature takes as many
    places as it has bins.
    """

    nodes: np.ndarray
    tried: np.ndarray
    widths: np.ndarray
    classes: int

    def sizes(self) -> np.ndarray:
        """The number of counts by tried feature and node."""
        return self.widths[self.tried.T] * self.classes

    def table(self, counts: np.ndarray) -> np.ndarray:
        """The counts as an array by class, node, tried feature and bin."""
        filled = np.arange(self.widths.max()) < self.widths[self.tried.T][..., None]
        out = np.zeros((self.classes, *filled.shape), np.int64)
        for one, n in zip(out, counts.reshape(-1, self.classes).T):
            one[filled] = n
        return out.swapaxes(1, 2)


class Alike:
    """Trees that draw alike but leave out different folds, with their nodes that are open at ``depth``.

    Such trees mostly begin with the same splits. Where all splits down to a node
    are the same, so are its rows, but for the folds left out. These rows are
    counted once, for the first of the trees: those of each fold that one of the
    trees leaves out at a place of their own, all others together.
    """

    def __init__(self, feature: np.ndarray, cut: np.ndarray, nodes: list[np.ndarray], folds: list[int], depth: int):
        self.feature, self.cut, self.depth = feature, cut, depth
        group = np.zeros((len(nodes), 1), np.int64)
        for d in range(depth):
            level = slice(1 << d, 2 << d)
            split = (group * (feature.max() + 2) + feature[:, level] + 1) * (cut.max() + 1) + cut[:, level]
            same = np.unique(split, return_inverse=True)[1].reshape(split.shape)
            group = np.stack([2 * same, 2 * same + 1], axis=2).reshape(len(nodes), -1)
        tree, at = np.repeat(np.arange(len(nodes)), [len(own) for own in nodes]), np.concatenate(nodes) - (1 << depth)
        _, first, group = np.unique(group[tree, at], return_index=True, return_inverse=True)
        shared = np.bincount(group) > 1
        apart = np.zeros((len(first), len(nodes) + 1), bool)
        apart[group, tree] = shared[group]
        apart[:, -1] = True
        place = np.cumsum(apart).reshape(apart.shape) - 1
        place = np.where(apart, place, place[:, -1:])
        place[group[~shared[group]], tree[~shared[group]]] = -1
        #: The node at each place, and the first place of each group of nodes with the same rows.
        self.nodes = np.repeat(at[first] + (1 << depth), apart.sum(axis=1))
        self.starts = np.cumsum(apart.sum(axis=1)) - apart.sum(axis=1)
        self.own = [(group[tree == i], place[group[tree == i], i]) for i in range(len(nodes))]
        #: For each tree, the places by node and fold; -1 where rows are counted for another tree, or not at all.
        self.places = np.full((len(nodes), 1 << depth, len(nodes) + 1), -1, np.int32)
        self.places[tree[first], at[first]] = place
        self.column = {f: i for i, f in enumerate(folds)}

    def columns(self, fold: np.ndarray) -> np.ndarray:
        """The last axis of ``places`` for rows of some folds."""
        table = np.array([self.column.get(f, len(self.column)) for f in range(int(fold.max(initial=0)) + 1)])
        return table.take(fold)

    def reached(self, tree: int, cells: np.ndarray, classes: int) -> np.ndarray:
        """The node at ``depth``, counted from 0, that each row comes to; of use only where ``places`` has one.

        ``cells`` holds the rows' bins by feature, times ``classes``, plus the label.
        """
        needed = [(self.places[tree] >= 0).any(axis=1)]
        for _ in range(self.depth):
            needed.insert(0, needed[0].reshape(-1, 2).any(axis=1))
        feature, top = self.feature[tree], (self.cut[tree] * classes + classes - 1).astype(cells.dtype)
        node = np.zeros(cells.shape[1], np.uint8)
        for d in range(min(self.depth, WHOLE_STEPS)):
            right = np.zeros(len(node), bool)
            for i in np.flatnonzero(needed[d]).tolist():
                right |= (node == i) & (cells[feature[i + (1 << d)]] > top[i + (1 << d)])
            node = 2 * node + right
        node, row = node.astype(np.int64), np.arange(len(node))
        start, flat = np.maximum(feature, 0) * len(row), cells.ravel()
        for d in range(WHOLE_STEPS, self.depth):
            level = slice(1 << d, 2 << d)
            cell = start[level].take(node)
            cell += row
            right = flat.take(cell) > top[level].take(node)
            node <<= 1
            node += right
        return node

    def of_trees(self, counts: np.ndarray) -> Iterator[np.ndarray]:
        """The counts at each tree's open nodes, from those at all places (second axis)."""
        whole = np.add.reduceat(counts, self.starts, axis=1)
        for group, left_out in self.own:
            own = whole[:, group]
            own[:, left_out >= 0] -= counts[:, left_out[left_out >= 0]]
            yield own


def grow(rows: DataFrame, p: ForestParams, cuts: list[np.ndarray], classes: int, folds: list[int]) -> dict[int, Forest]:
    """A forest for each of ``folds``, grown without that fold's rows (-1: on all rows).

    ``cut`` of the forests returned is a bin number; see ``in_values``.
    """
    spark, n_trees, features = rows.sparkSession, p.num_trees * len(folds), len(cuts)
    widths = np.array([len(c) + 1 for c in cuts] or [1])
    bins, shape = int(widths.max()), (n_trees, 2 << p.max_depth)
    forest = Forest(np.full(shape, -1), np.zeros(shape, np.int64), np.zeros((*shape, classes), np.int64), np.zeros(shape))
    subset = min(p.feature_subset, features)
    waiting = {t: np.array([1]) for t in range(n_trees)}

    def opened(t: int, nodes: np.ndarray) -> OpenNodes:
        return OpenNodes(nodes, candidates(nodes, t % p.num_trees, p.seed, features, subset), widths, classes)

    def best_splits(t: int, own: np.ndarray, counts: np.ndarray) -> pa.Table:
        tried = candidates(own, t % p.num_trees, p.seed, features, subset)
        left = counts.cumsum(axis=3)
        whole = left[:, :, :1, -1:]
        right = whole - left
        n_left, n_right = left.sum(axis=0), right.sum(axis=0)
        gain = (n_left + n_right) * _impurity(whole, p.impurity) - n_left * _impurity(left, p.impurity) - n_right * _impurity(right, p.impurity)
        gain = np.where((n_left > 0) & (n_right > 0), gain, 0).reshape(len(own), -1)
        best = gain.argmax(axis=1)
        node = np.arange(len(own))
        slot, cut = np.divmod(best, bins)
        top = gain[node, best]
        feature = np.where(top > 1e-9, tried[node, slot], -1)
        columns = [np.full(len(own), t), own, feature, cut, top]
        return pa.table([*map(pa.array, columns), _lists(whole[:, :, 0, 0].T), _lists(left[:, node, slot, cut].T)], names=["tree", "node", "feature", "cut", "gain", "whole", "left"])

    def level(trees: list[int], depth: int) -> None:
        shared = spark.sparkContext.broadcast((forest.feature[trees, : 1 << depth], forest.cut[trees, : 1 << depth], {t: waiting[t] for t in trees}))

        def alike(number: int) -> tuple[list[int], Alike]:
            """The trees with this number in the forests of all folds."""
            feature, cut, nodes = shared.value
            at, own = map(list, zip(*[(at, t) for at, t in enumerate(nodes) if t % p.num_trees == number]))
            return own, Alike(feature[at], cut[at], [nodes[t] for t in own], [folds[t // p.num_trees] for t in own], depth)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            groups = {number: alike(number)[1] for number in {t % p.num_trees: None for t in shared.value[2]}}
            layouts, found = {number: opened(number, g.nodes) for number, g in groups.items()}, {}
            kind = np.min_scalar_type(bins * classes)
            for x, row in _examples(batches, cuts):
                cells = x.astype(kind) * kind.type(classes) + row["label"].astype(kind)[:, None]
                for number, group in groups.items():
                    times = draws(row["key"], row["n"], number, p.seed)
                    taken = np.flatnonzero(times)
                    drawn, times, column = np.ascontiguousarray(cells[taken].T), times[taken].astype(float), group.columns(row["fold"][taken])
                    sizes = layouts[number].sizes()
                    starts, tried = np.cumsum(sizes, axis=1) - sizes, layouts[number].tried.T * len(taken)
                    held = found.setdefault(number, Totals(sizes.sum(axis=1)))
                    for tree, places in enumerate(group.places):
                        if places.max(initial=-1) < 0:
                            continue
                        node = group.reached(tree, drawn, classes)
                        node *= places.shape[1]
                        node += column
                        place = places.take(node)
                        here = np.flatnonzero(place >= 0)
                        place, weight = place.take(here), times.take(here)

                        def counts() -> Iterator[np.ndarray]:
                            for start, feature in zip(starts, tried):
                                cell = feature.take(place)
                                cell += here
                                at = start.take(place)
                                at += drawn.take(cell)
                                yield np.bincount(at, weight)

                        held.add(counts(), int(weight.sum()))
            for number in list(found):
                n = np.concatenate(found.pop(number).parts)
                small = n.astype(np.min_scalar_type(int(n.max(initial=0))))
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([small.tobytes()])], ["number", "counts"])

        def choose(key: tuple, table: pa.Table) -> pa.Table:
            trees, group = alike(key[0].as_py())
            layout = opened(key[0].as_py(), group.nodes)
            total = np.zeros(layout.sizes().sum(), np.int64)
            for c in (c.as_buffer() for c in table["counts"]):
                total += np.frombuffer(c, f"u{c.size // len(total)}").astype(np.int64)
            return pa.concat_tables([best_splits(t, shared.value[2][t], n) for t, n in zip(trees, group.of_trees(layout.table(total)))])

        counted = rows.mapInArrow(count, "number long, counts binary")
        splits = counted.groupBy("number").applyInArrow(choose, "tree long, node long, feature long, cut long, gain double, whole array<long>, left array<long>").toArrow()
        for t in trees:
            waiting.pop(t)
        if not splits.num_rows:
            return
        at = splits["tree"].to_numpy(), splits["node"].to_numpy()
        whole, left = (splits[c].combine_chunks().flatten().to_numpy().reshape(-1, classes) for c in ("whole", "left"))
        forest.counts[at] = whole
        split = splits["feature"].to_numpy() >= 0
        tree, node, whole, left = at[0][split], at[1][split], whole[split], left[split]
        forest.feature[tree, node], forest.cut[tree, node], forest.gain[tree, node] = (splits[c].to_numpy()[split] for c in ("feature", "cut", "gain"))
        forest.counts[tree, 2 * node], forest.counts[tree, 2 * node + 1] = left, whole - left
        if depth + 1 < p.max_depth:
            below, counts = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([left, whole - left])
            tree = np.concatenate([tree, tree])
            mixed = (counts > 0).sum(axis=1) > 1
            tree, below = tree[mixed], below[mixed]
            order = np.lexsort((below, tree))
            names, first = np.unique(tree[order], return_index=True)
            waiting.update(zip(names.tolist(), np.split(below[order], first[1:])))

    usual = subset * classes * widths.mean()  # counts of a node; features are tried equally often
    for depth in range(p.max_depth):
        trees = sorted(waiting, key=lambda t: (t % p.num_trees, t))
        while trees:
            held = np.cumsum([len(waiting[t]) * usual for t in trees])
            n = max(1, int(np.searchsorted(held, HELD_COUNTS, "right")))
            level(trees[:n], depth)
            trees = trees[n:]
    own = [slice(i * p.num_trees, (i + 1) * p.num_trees) for i in range(len(folds))]
    return {fold: Forest(forest.feature[s], forest.cut[s], forest.counts[s], forest.gain[s]) for fold, s in zip(folds, own)}


def in_values(forest: Forest, cuts: list[np.ndarray]) -> Forest:
    """The forest with feature values for bin numbers, to score new rows."""
    longest = max(map(len, cuts), default=0) + 1
    table = np.stack([np.pad(c, (0, longest - len(c)), constant_values=np.inf) for c in cuts]) if cuts else np.zeros((1, 1))
    return replace(forest, cut=np.where(forest.feature >= 0, table[forest.feature, forest.cut], 0.0))


def _sizes(rows: DataFrame) -> tuple[int, int]:
    """Distinct examples and classes."""
    n, top = rows.agg(F.count(F.lit(1)), F.max("label")).first()
    return n, max(2, (top or 0) + 1)


def fit(rows: DataFrame, p: ForestParams = BASELINE) -> Forest:
    """The forest grown on all of ``rows`` (see ``training_rows``)."""
    n_rows, classes = _sizes(rows)
    cuts = split_points(rows, n_rows, [p.max_bins])[p.max_bins]
    return in_values(grow(rows, p, cuts, classes, [-1])[-1], cuts)


def predict(forest: Forest, df: DataFrame, features: list[str]) -> DataFrame:
    """``df`` with ``probabilities`` (the mean of the trees' class shares) and ``prediction`` (ties: the smaller label)."""
    shared = df.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("array<double>")
    def probabilities(x: pd.Series) -> pd.Series:
        forest, x = shared.value, np.stack(x) if len(x) else np.zeros((0, 1))
        shares, total = forest.shares(), 0.0
        for t in range(len(shares)):
            *_, (_, node) = forest.walk(x, t)
            total = total + shares[t][node]
        return pd.Series(list(total / len(shares)))

    scored = df.withColumn("probabilities", probabilities(F.array(*[F.col(f).cast("double") for f in features])))
    return scored.withColumn("prediction", (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("double"))


def contributions(forest: Forest, df: DataFrame, features: list[str], label: int) -> DataFrame:
    """``df`` with ``base``, the mean share of ``label`` at the roots, and ``contributions``, what each feature adds to it.

    On a row's way down a tree each step changes the share; the change is
    credited to the feature decided on. Base and contributions add up to the
    forest's probability of ``label``.
    """
    shared = df.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("array<double>")
    def credited(x: pd.Series) -> pd.Series:
        forest, x = shared.value, np.stack(x) if len(x) else np.zeros((0, len(features)))
        shares, out, row = forest.shares()[:, :, label], np.zeros((len(x), len(features))), np.arange(len(x))
        for t in range(len(shares)):
            before = np.full(len(x), shares[t, 1])
            for f, node in forest.walk(x, t):
                out[row, f] += shares[t][node] - before  # no change where no feature decides
                before = shares[t][node]
        return pd.Series(list(out / len(shares)))

    base = float(forest.shares()[:, 1, label].mean())
    return df.withColumn("base", F.lit(base)).withColumn("contributions", credited(F.array(*[F.col(f).cast("double") for f in features])))


def accepted_at(scored: DataFrame, cutoffs: range) -> DataFrame:
    """Rows of (good, p) with p at or above each cut-off, in percent, and below it; one pass for all cut-offs."""
    sums = []
    for c in cutoffs:
        accepted = F.col("p") >= F.lit(c / 100)
        sums += [F.count_if(F.col("good") & accepted).alias(f"good_{c}"), F.count_if(~F.col("good") & accepted).alias(f"bad_{c}")]
    sums += [F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")]
    rows = [
        F.struct(
            F.lit(c).alias("cutoff_pct"),
            F.col(f"good_{c}").alias("good_accepted"),
            F.col(f"bad_{c}").alias("bad_accepted"),
            (F.col("good") - F.col(f"good_{c}")).alias("good_declined"),
            (F.col("bad") - F.col(f"bad_{c}")).alias("bad_declined"),
        )
        for c in cutoffs
    ]
    return scored.agg(*sums).select(F.inline(F.array(*rows)))


@dataclass
class FoldResult:
    fold: int
    n_fit: int
    n_validate: int
    f1: float


def evaluate(rows: DataFrame, k: int, settings: list[ForestParams], cuts: list[np.ndarray], classes: int) -> list[list[FoldResult]]:
    """Cross-validation of ``settings`` that share bins, impurity, features and seed; ``rows`` have folds 0 to k - 1.

    The largest forest is grown once per fold, and one pass scores each fold's
    rows with all settings.
    """
    largest = replace(settings[0], num_trees=max(s.num_trees for s in settings), max_depth=max(s.max_depth for s in settings))
    grown = grow(rows, largest, cuts, classes, list(range(k)))
    small = {fold: Forest(f.feature.astype(np.int32), f.cut.astype(np.int32), f.counts, np.zeros(0)) for fold, f in grown.items()}  # every task holds them all
    shared = rows.sparkSession.sparkContext.broadcast(small)
    sizes, depths = {s.num_trees for s in settings}, sorted({s.max_depth for s in settings})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, row in _examples(batches, cuts):
            for fold in np.unique(row["fold"]).tolist():
                own, forest = np.flatnonzero(row["fold"] == fold), shared.value[fold]
                shares, totals = forest.shares(), dict.fromkeys(depths, 0.0)
                for t in range(largest.num_trees):
                    for step, (_, node) in enumerate(forest.walk(x[own], t, depths[-1]), 1):
                        if step in totals:
                            totals[step] = totals[step] + shares[t][node]
                    for i, s in enumerate(settings if t + 1 in sizes else []):
                        if s.num_trees == t + 1:
                            pair, at = np.unique(row["label"][own] * classes + np.argmax(totals[s.max_depth], axis=1), return_inverse=True)
                            n = np.bincount(at, row["n"][own], len(pair)).astype(np.int64)
                            columns = [np.full(len(pair), i), np.full(len(pair), fold), *np.divmod(pair, classes), n]
                            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["setting", "fold", "label", "prediction", "n"])

    pairs = rows.mapInArrow(score, "setting long, fold long, label long, prediction long, n long")
    pairs = pairs.groupBy("setting", "fold", "label", "prediction").agg(F.sum("n").alias("n")).collect()  # classes squared per setting and fold
    out = []
    for i in range(len(settings)):
        counts = [[(r["label"], r["prediction"], r["n"]) for r in pairs if (r["setting"], r["fold"]) == (i, fold)] for fold in range(k)]
        total = sum(n for c in counts for *_, n in c)
        scored = [f1_from_counts(c) for c in counts]
        out.append([FoldResult(fold, total - n, n, f1) for fold, (n, _, f1) in enumerate(scored)])
    return out


def cross_validate(rows: DataFrame, k: int, p: ForestParams) -> list[FoldResult]:
    """Fit on k-1 folds and score the held-out fold, for every fold."""
    n_rows, classes = _sizes(rows)
    return evaluate(rows, k, [p], split_points(rows, n_rows, [p.max_bins])[p.max_bins], classes)[0]


def fingerprint(df: DataFrame, columns: list[str]) -> str:
    """Row count and an order-independent sum of row hashes of ``columns``.

    Saved grid candidates are keyed by it, so a search restarted over changed
    training data does not reuse scores computed on the old data.
    """
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*[F.col(c) for c in columns]).cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}:{row['h']}"


def candidate_id(p: ForestParams, tag: str) -> str:
    return hashlib.sha1(json.dumps([asdict(p), tag], sort_keys=True).encode()).hexdigest()[:16]


def grid_search(rows: DataFrame, k: int, grid: list[ForestParams], resume_dir: str, tag: str = "", parallelism: int = 4) -> list[tuple[ForestParams, float]]:
    """Mean fold F1 per candidate, in grid order; finished candidates are saved and reused.

    Candidates that differ in depth and number of trees alone are evaluated
    together, and ``parallelism`` such groups at a time.
    """
    spark = rows.sparkSession
    paths = {p: f"{resume_dir}/{candidate_id(p, tag)}" for p in grid}
    scores = {p: float(spark.read.parquet(path).first()["avg_f1"]) for p, path in paths.items() if path_exists(spark, f"{path}/_SUCCESS")}
    groups: dict[ForestParams, list[ForestParams]] = {}
    for p in grid:
        if p not in scores:
            groups.setdefault(replace(p, num_trees=0, max_depth=0), []).append(p)
    if groups:
        n_rows, classes = _sizes(rows)
        cuts = split_points(rows, n_rows, sorted({p.max_bins for p in groups}))

    def one(group: list[ForestParams]) -> None:
        for p, folds in zip(group, evaluate(rows, k, group, cuts[group[0].max_bins], classes)):
            scores[p] = sum(r.f1 for r in folds) / len(folds)
            row = spark.createDataFrame([(json.dumps(asdict(p)), scores[p])], "params string, avg_f1 double")
            row.coalesce(1).write.mode("overwrite").parquet(paths[p])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(one, groups.values()))
    return [(p, scores[p]) for p in grid]


def best_candidate(results: list[tuple[ForestParams, float]]) -> ForestParams:
    """Highest mean F1; ties go to the first in grid order."""
    return max(results, key=lambda r: r[1])[0]
