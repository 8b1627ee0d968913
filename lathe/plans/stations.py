"""Jobs about rental stations, from the current records of table ``rental_hours``.

``station_day_profiles_job`` groups stations by the shape of their day, so that
stations with different rush hours can be supplied with bikes differently.
``demand_planned_stations_job`` estimates the rentals of planned stations from
their size and the demand around them, to choose where to open next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lathe.operators import kmeans as KM
from lathe.operators import rental as R
from lathe.operators.linear import moments, solve_elastic_net
from lathe.operators.nearest import mean_of_nearest
from lathe.operators.tables import materialize, write_table
from lathe.plans.rental import ELASTIC_NET_PARAM, REG_PARAM, stored_current
from lathe.session import fresh_dir
from lathe.sources.readers import read_table

STATION = ["system_id", "station_id"]
NEIGHBOURS = 5
CATALOGUE = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("system_id", T.LongType()), T.StructField("capacity", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in ("east_km", "north_km")]
)
HOURS = [f"h{h:02d}" for h in range(24)]


def day_profiles(records: DataFrame) -> DataFrame:
    """Per station its mean rentals at each hour, ``h00`` to ``h23``, as shares of their sum.

    Stations without records at some hour, or without any rentals, have no profile.
    """
    at_hour = [F.avg(F.when(F.col("hr") == h, F.col("cnt"))).alias(name) for h, name in enumerate(HOURS)]
    means = records.where("station_id IS NOT NULL").groupBy(*STATION).agg(*at_hour).dropna(subset=HOURS)
    total = sum((F.col(h) for h in HOURS), F.lit(0.0))
    return means.withColumn("total", total).where("total > 0").select(*STATION, *[(F.col(h) / F.col("total")).alias(h) for h in HOURS])


def station_day_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's day profile and which of two groups of similar profiles it belongs to."""
    return group_profiles(spark, data_dir, fresh_dir(spark, "station-profiles"))


def group_profiles(spark: SparkSession, data_dir: str, out_dir: str, groups: int = 2) -> DataFrame:
    """Stations in ``groups`` groups by their profiles; bad lines, and the centres with
    their numbers of stations, are written under ``out_dir``.

    Groups are numbered by their centres, from the first hour on.
    """
    profiles = materialize(spark, day_profiles(stored_current(spark, data_dir, out_dir)), f"{out_dir}/profiles")
    [(centers, _, _)] = KM.sweep(profiles, HOURS, [groups])
    centers = KM.order_centers(centers)
    cluster, _ = KM.nearest(HOURS, centers)
    grouped = materialize(spark, profiles.select(*STATION, F.array(*HOURS).alias("profile"), cluster.alias("cluster")), f"{out_dir}/grouped")
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(centers)]
    sizes = grouped.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_stations"))
    write_table(spark.createDataFrame(rows, "cluster int, center array<double>").join(sizes, "cluster", "left").fillna(0, ["n_stations"]), f"{out_dir}/centers")
    return grouped


def demand_planned_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected rentals an hour of each station in the catalogue that has no records yet."""
    return expect_demand(spark, data_dir, fresh_dir(spark, "planned-stations"))


def expect_demand(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Elastic net on the demand fields, a station's capacity and the mean rentals of its
    nearest open stations, for stations without records at average demand fields.

    Stations without capacity or place are left out. Bad lines and intermediate
    tables are written under ``out_dir``.
    """
    finite = [F.abs(F.col(c)) < float("inf") for c in ("east_km", "north_km")]  # false for NaN too, which counts as largest
    catalogue = read_table(spark, data_dir, "rental_stations", CATALOGUE).where(F.col("capacity").isNotNull() & finite[0] & finite[1])
    means = stored_current(spark, data_dir, out_dir).groupBy(*STATION).agg(F.avg("cnt").alias("value"))
    stations = materialize(spark, catalogue.join(means, STATION, "left"), f"{out_dir}/stations")
    places = stations.select(F.col("station_id").alias("id"), F.col("east_km").alias("x"), F.col("north_km").alias("y"), "value")
    nearby = mean_of_nearest(places.drop("value"), places.where("value IS NOT NULL"), NEIGHBOURS, f"{out_dir}/nearest")
    stations = materialize(spark, stations.join(nearby.select(F.col("id").alias("station_id"), F.col("nearby").alias("nearby_cnt")), "station_id"), f"{out_dir}/with-nearby")

    records = spark.read.parquet(f"{out_dir}/current").join(stations.select(*STATION, "capacity", "nearby_cnt"), STATION)
    features = [*R.NUMERIC_FEATURES, "capacity", "nearby_cnt"]
    sums = moments(records, features, "cnt").first().asDict()
    planned = stations.where("value IS NULL")
    if not sums["n"]:
        return planned.select("station_id", "system_id", "capacity", "nearby_cnt", F.lit(0.0).alias("expected_cnt")).limit(0)
    intercept, weights = solve_elastic_net(sums, len(features), REG_PARAM, ELASTIC_NET_PARAM)
    average = intercept + sum(w * sums[f"s_{j}"] / sums["n"] for j, w in enumerate(weights[:-2]))
    expected = F.lit(float(average)) + F.lit(float(weights[-2])) * F.col("capacity") + F.lit(float(weights[-1])) * F.col("nearby_cnt")
    return planned.select("station_id", "system_id", "capacity", "nearby_cnt", expected.alias("expected_cnt"))
