"""The nearest sites of each place on a flat map, found through grid cells.

A place is compared with the sites of its own cell and the eight around it. If
its k nearest ones there lie closer than a cell is wide, no other site can be
nearer; other places go on with cells twice as wide. Work is thus in proportion
to the number of places, wherever they crowd, and no two tables are crossed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.operators.tables import materialize

#: The steps to a cell itself and the eight around it.
AROUND = "explode(flatten(transform(array(-1, 0, 1), i -> transform(array(-1, 0, 1), j -> struct(i AS i, j AS j)))))"


def mean_of_nearest(places: DataFrame, sites: DataFrame, k: int, work_dir: str) -> DataFrame:
    """(id, nearby) per place: the mean ``value`` of its ``k`` nearest sites, 0 if there is none.

    ``places`` has id, x and y, all finite; ``sites`` also value. A place is
    never its own site; of sites equally far the smaller ids count. Each round's
    results are stored under ``work_dir``.
    """
    spark = places.sparkSession
    # Of sites at one place only the first k can count, and one more where a site looks for others.
    first = Window.partitionBy("x", "y").orderBy("id")
    sites = materialize(spark, sites.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k + 1).drop("rank"), f"{work_dir}/sites")
    ends = [f(c) for c in "xy" for f in (F.min, F.max)]
    n, *site_ends = sites.agg(F.count(F.lit(1)), *ends).first()
    if not n:
        return places.select("id", F.lit(0.0).alias("nearby"))
    place_ends = places.agg(*ends).first()
    if place_ends[0] is None:
        return places.select("id", F.lit(0.0).alias("nearby"))
    extent = max(max(site_ends[i + 1], place_ends[i + 1]) - min(site_ends[i], place_ends[i]) for i in (0, 2)) or 1.0
    side, done = extent / (4 * n**0.5), []
    while True:
        last = side > extent
        cell = [F.floor(F.col(c) / side).alias(f"cell_{c}") for c in "xy"]
        near = places.select("*", *cell).select("id", "x", "y", "cell_x", "cell_y", F.expr(AROUND).alias("step"))
        near = near.select("id", "x", "y", (F.col("cell_x") + F.col("step.i")).alias("cell_x"), (F.col("cell_y") + F.col("step.j")).alias("cell_y"))
        others = sites.select(F.col("id").alias("site"), F.col("x").alias("site_x"), F.col("y").alias("site_y"), "value", *cell)
        far = F.pow(F.col("x") - F.col("site_x"), 2) + F.pow(F.col("y") - F.col("site_y"), 2)
        pairs = near.join(others, ["cell_x", "cell_y"]).where("id != site").select("id", "site", "value", far.alias("far"))
        ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("far", "site"))).where(F.col("rank") <= k)
        found = ranked.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("far"), F.avg("value").alias("nearby"))
        settled = F.lit(last) | F.coalesce((F.col("n") == k) & (F.sqrt("far") < side), F.lit(False))
        out = materialize(spark, places.join(found, "id", "left").select("id", "x", "y", "nearby", settled.alias("settled")), f"{work_dir}/round={len(done)}")
        done.append(out.where("settled").select("id", F.coalesce("nearby", F.lit(0.0)).alias("nearby")))
        places = out.where("NOT settled").select("id", "x", "y")
        if last or places.isEmpty():
            return reduce(DataFrame.unionByName, done)
        side *= 2
