"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import Scratch


def _stars(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _with_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``m``, the least of ``a`` and everything linked to it."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return pairs.join(least, "a")


def components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); component is the least node reached.

    Each round links every node to the least of its neighbours, once over the
    greater and once over the smaller ones, so the number of rounds grows with
    the logarithm of a component's size. A component of any size stays a set
    of rows; nothing of it is gathered in one place.
    """
    current, seen = scratch.store(_stars(links), "links"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(_with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        joined = _with_least(large)
        small = joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        following = scratch.store(_stars(small.select("e.*")), "links")
        scratch.drop(current)
        current, seen = following, state


def merge_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` (position of each element's first member) after joining the sets of ``a[i]`` and ``b[i]``."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return parent
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := parent[parent], parent):
            parent = up
