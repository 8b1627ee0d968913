"""Mixing sources to target weights by balanced sampling (cube method).

A source whose target is r times its size takes every document floor(r) times
and some once more. Which ones is drawn so that the source's words and
documents both come out as planned: inclusion probabilities move along the
null space of these two constraints until they are 0 or 1. Groups of a
thousand documents are moved at a time; each leaves two undecided, which meet
in the next round, until a source has a handful left. These land on whole
numbers one constraint short. What that leaves a source above or below its
target is then mended by taking a few documents once more or less, the largest
that fit first, so that what remains is smaller than most documents.

Defined results: a null source is a source of its own; empty documents count
as documents of size 0; rows repeated whole are taken together; draws depend
only on the rows and ``seed``, so a rerun gives the same mix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.llm.common import Scratch, as_row, row_key, word_count
from lathe.llm.rounds import settle

GROUP_ROWS = 1_000
EDGE = 1e-9
#: How often a document is taken at most.
MOST = 2.0


def source_targets(scratch: Scratch, sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = MOST) -> DataFrame:
    """(source, part, source_size, target) from rows of (source, size).

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``share`` times all sizes by weight. No target exceeds ``most`` times its
    source's size; what is above goes to the others by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    plan = scratch.store(per_source.withColumn("weight", weight), "sources")
    limit, total, level = F.col("source_size") * most, None, None
    while True:
        above = F.lit(False) if level is None else F.col("weight") * level >= limit
        size, capped, open_weight = plan.agg(
            F.sum("source_size"), F.sum(F.when(above, limit).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight")))
        ).first()
        total = share * (size or 0)
        raised = (total - capped) / open_weight if open_weight else level or 0.0
        if level is not None and raised <= level:
            break
        level = raised
    target = F.least(F.col("weight") * F.lit(level), limit)
    return plan.select("source", F.xxhash64("source", F.col("source").isNull()).alias("part"), "source_size", target.alias("target"))


def _uniform(keys: np.ndarray, seed: int) -> np.ndarray:
    """A number in [0, 1) per key."""
    with np.errstate(over="ignore"):
        z = keys.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(2 * seed + 1)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


def _direction(x: list[float]) -> tuple[float, ...]:
    """A move of three, two or one probabilities that keeps what their number allows."""
    if len(x) == 3:
        u = (x[1] - x[2], x[2] - x[0], x[0] - x[1])
        return u if any(u) else (1.0, -1.0, 0.0)
    if len(x) == 2:
        return (x[1], -x[0]) if any(x) else (1.0, -1.0)
    return (1.0,)


def balance(mass: np.ndarray, chance: np.ndarray, draw: np.ndarray, land: bool) -> np.ndarray:
    """Move ``chance`` to 0 or 1, keeping its sum and its sum weighted by ``mass``.

    The last two stay between unless ``land`` is set; then they are settled
    keeping the weighted sum as long as two are left.
    """
    settled = (chance <= EDGE) | (chance >= 1 - EDGE)
    p, x, u = np.where(settled, np.rint(chance), chance).tolist(), mass.astype(float).tolist(), draw.tolist()
    waiting = [i for i in np.argsort(mass, kind="stable").tolist() if not settled[i]]
    held: list[int] = []
    while True:
        while waiting and len(held) < 3:
            held.append(waiting.pop())
        if len(held) < (1 if land else 3):
            break
        move = _direction([x[i] for i in held])
        up = min(((1 - p[i]) / v if v > 0 else -p[i] / v) for i, v in zip(held, move) if v)
        down = min((p[i] / v if v > 0 else (p[i] - 1) / v) for i, v in zip(held, move) if v)
        step = up if u[held[0]] * (up + down) < down else -down
        for i, v in zip(held, move):
            p[i] = min(1.0, max(0.0, p[i] + step * v))
            if p[i] <= EDGE or p[i] >= 1 - EDGE:
                p[i] = float(round(p[i]))
        held = [i for i in held if 0 < p[i] < 1]
    return np.array(p)


def mend(mass: np.ndarray, more: np.ndarray, planned: float, least: float, most: float) -> np.ndarray:
    """``more`` with single steps between ``least`` and ``most`` that bring the mass taken close to ``planned``."""
    more, over = more.copy(), float((more * mass).sum()) - planned
    for i in np.argsort(-mass, kind="stable").tolist():
        step = -1 if over > 0 else 1
        if 2 * abs(over) > mass[i] > 0 and least <= more[i] + step <= most:
            more[i] += step
            over += step * float(mass[i])
    return more


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 1, **shares) -> DataFrame:
    """(doc_id, row_key, size, source_size, target, copies) per document.

    ``shares`` go to ``source_targets``. Sizes are numbers of words.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    rows = docs.select(
        docs[id_col].cast("long").alias("doc_id"), row_key(docs, id_col, text_col).alias("row_key"), docs[source_col].alias("source"), word_count(docs[text_col]).alias("size")
    )
    rows = scratch.store(rows, "sizes")
    plan = scratch.store(source_targets(scratch, rows, **shares), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sized = rows.join(plan, rows["source"].eqNullSafe(plan["source"])).drop("source").withColumn("ratio", ratio)
    units = sized.groupBy("part", F.col("row_key").alias("spread")).agg(F.sum("size").alias("mass"), F.first("ratio").alias("ratio"))
    units = units.select("part", "spread", "mass", F.floor("ratio").alias("whole"), (F.col("ratio") - F.floor("ratio")).alias("chance"))
    most = np.ceil(shares.get("most", MOST))

    def step(group: dict[str, np.ndarray], round_no: int, last: bool) -> dict[str, np.ndarray]:
        order = np.argsort(group["spread"])
        group = {k: v[order] for k, v in group.items() if k != "group"}
        mass, whole, planned = group["mass"], group["whole"], float((group["mass"] * group["chance"]).sum())
        group["chance"] = balance(mass, group["chance"], _uniform(group["spread"], seed), last)
        if last:
            group["chance"] = mend(mass, group["chance"], planned, -whole[0], most - whole[0])
            return group | {"open": np.zeros(len(mass), bool)}
        return group | {"open": (group["chance"] > 0) & (group["chance"] < 1)}

    drawn = settle(scratch, units, step, "part long, spread long, mass long, whole long, chance double, open boolean", GROUP_ROWS)
    drawn = drawn.select("part", F.col("spread").alias("row_key"), F.col("chance").cast("long").alias("more"))
    return sized.join(drawn, ["part", "row_key"]).select(
        "doc_id", "row_key", "size", "source_size", "target", (F.floor("ratio") + F.col("more")).alias("copies")
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 1, **shares) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: each document as often as it is taken."""
    copies = mix(docs, id_col, text_col, source_col, seed, **shares).where("copies > 0").groupBy("row_key").agg(F.max("copies").alias("copies"))
    rows = docs.select(as_row(docs), row_key(docs, id_col, text_col).alias("row_key")).join(copies, "row_key")
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
