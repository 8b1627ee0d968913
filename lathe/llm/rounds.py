"""Settling rows group by group: what a group leaves open meets again in fewer groups."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import Scratch, map_sorted_groups


def settle(
    scratch: Scratch,
    rows: DataFrame,
    step: Callable[[dict[str, np.ndarray], int, bool], dict[str, np.ndarray]],
    schema: str,
    group_rows: int,
) -> DataFrame:
    """Apply ``step`` to groups of about ``group_rows`` rows until none is open.

    ``rows`` has ``part`` (rows of different parts never meet) and ``spread``
    (a hash that deals a part's rows to groups). ``step`` gets a group, the
    round's number and whether it is the last, and returns the columns of
    ``schema``: those of ``rows``, and ``open``.
    A part takes part in further rounds while its open rows fill several
    groups and get fewer by half at least; the last round settles everything.
    """
    settled, left_before = [], None
    while True:
        counts = scratch.store(rows.groupBy("part").agg(F.count(F.lit(1)).alias("rows_left")), "counts")
        largest, left = counts.agg(F.max("rows_left"), F.sum("rows_left")).first()
        last = not left or largest <= group_rows
        stuck = left_before is not None and left and left > left_before / 2
        groups = F.ceil(F.col("rows_left") / group_rows)
        dealt = rows.join(counts, "part").withColumn("group", F.pmod(F.xxhash64("spread", F.lit(len(settled))), groups))
        final = bool(last or stuck)
        out = map_sorted_groups(dealt.drop("rows_left"), ["part", "group"], lambda g, n=len(settled), final=final: step(g, n, final), schema)
        out = scratch.store(out, "round")
        settled.append(out.where("NOT open"))
        if final:
            return reduce(DataFrame.unionByName, settled).drop("open")
        rows, left_before = out.where("open").drop("open"), left
