"""Structured Streaming jobs: rental ingest with upsert, and batch-fitted scoring.

All jobs read a folder of Parquet files as a file stream (new files are picked
up in arrival order, ``maxFilesPerTrigger`` at a time) and handle each
micro-batch in ``foreachBatch``. Progress is saved in the stream checkpoint,
so a stopped job resumes at the first unfinished batch.

Exactly-once results come from idempotent batch writes:

* appended outputs (scores, assignments, quarantine) are written to a folder
  named after the batch id with overwrite, so a batch replayed after a crash
  replaces its own earlier, partial output;
* upserts follow the "latest delivery wins" rule, a max per key, which gives
  the same table when a batch is applied twice and does not depend on the
  order in which lines arrive; late lines are applied whenever they come and
  nothing is dropped for lateness.

An upserted table is kept as a change log plus a base snapshot (see
:class:`lathe.operators.tables.UpsertTable`): a micro-batch writes only its
own rows, reading merges the base with the newer changes, and every
``compact_every`` batches the log is folded into a new base. A batch
therefore costs work in proportion to its own size, not to the size of the
table.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from lathe.operators import kmeans as KM
from lathe.operators import ratings as RT
from lathe.operators import rental as R
from lathe.operators.linear import LinearModel, moments, solve_by_group
from lathe.operators.logistic import margin, predicted_class, probability
from lathe.operators.points import COORDS, classify_points, good_points, rejected_points
from lathe.operators.tables import UpsertTable, list_dirs, materialize, path_exists


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream over the Parquet files landing in ``path``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(path)
    )


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _append(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id:010d}")


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Union of all batch outputs written under ``folder`` (empty if none)."""
    if not list_dirs(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


# ----------------------------------------------------------- rental ingest


def rental_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{out_dir}/current", R.latest_versions)


def rental_ingest_handler(spark: SparkSession, out_dir: str) -> Callable[[DataFrame, int], None]:
    """Quarantine bad lines and upsert good ones into ``<out_dir>/current``."""
    table = rental_table(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = R.classify_lines(batch).persist()
        try:
            _append(R.rejected_lines(classified), f"{out_dir}/quarantine", batch_id)
            table.upsert(R.good_records(classified), batch_id)
        finally:
            classified.unpersist()

    return handle


def current_from_stream(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The upserted current-record table (record columns), if any batch ran."""
    current = rental_table(spark, out_dir).read()
    return None if current is None else current.select(*R.RECORD_COLUMNS)


# ------------------------------------------------------------ demand scores


SCORE_COLUMNS = ["system_id", "instant", "cnt", "prediction", "residual"]


def _latest_score(df: DataFrame) -> DataFrame:
    version = F.struct("delivered_at", "line", *SCORE_COLUMNS[2:])
    return df.groupBy(*R.KEY).agg(F.max(version).alias("_v")).select(*R.KEY, "_v.*")


def score_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{out_dir}/scores", _latest_score)


def demand_score_handler(spark: SparkSession, model: LinearModel, out_dir: str) -> Callable[[DataFrame, int], None]:
    """Score good lines and upsert the scores, latest delivery winning."""
    table = score_table(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = R.classify_lines(batch).persist()
        try:
            _append(R.rejected_lines(classified), f"{out_dir}/quarantine", batch_id)
            good = R.good_records(classified).withColumn("cnt", F.col("cnt").cast("double"))
            pred = model.predict()
            scored = good.select(
                *R.KEY, "delivered_at", "line", "cnt", pred.alias("prediction"), (F.col("cnt") - pred).alias("residual")
            )
            table.upsert(scored, batch_id)
        finally:
            classified.unpersist()

    return handle


def demand_scores(spark: SparkSession, out_dir: str) -> DataFrame | None:
    current = score_table(spark, out_dir).read()
    return None if current is None else current.select(*SCORE_COLUMNS)


# ------------------------------------------------------------ daily refits


def day_changes(records: DataFrame, stored: DataFrame | None) -> DataFrame:
    """What each day's deliveries changed in the current records.

    ``records`` are good lines with their ``as_of`` day, ``stored`` the current
    records before them. For each record delivered on a day there is a row with
    ``sign`` 1, the version current at the end of the day, and one with ``sign``
    -1, the version it replaced (if any).
    """
    fields = [c for c in records.columns if c not in (*R.KEY, "as_of")]
    rank = ["delivered_at", "line", "station_id"]
    version = F.struct(*rank, *[c for c in fields if c not in rank])
    versions = records.groupBy(*R.KEY, "as_of").agg(F.max(version).alias("version"))
    if stored is not None:
        versions = versions.unionByName(stored.select(*R.KEY, F.lit(None).cast("date").alias("as_of"), version.alias("version")))
    days = Window.partitionBy(*R.KEY).orderBy(F.asc_nulls_first("as_of"))
    now = F.max("version").over(days.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("version").over(days.rowsBetween(Window.unboundedPreceding, -1))
    both = F.array(F.struct(F.lit(1).alias("sign"), now.alias("v")), F.struct(F.lit(-1).alias("sign"), before.alias("v")))
    changes = versions.select("as_of", both.alias("both")).where("as_of IS NOT NULL")
    return changes.select("as_of", F.inline("both")).where("v IS NOT NULL").select("as_of", "sign", "v.*")


def demand_refit_handler(spark: SparkSession, features: list[str], label: str, reg: float, alpha: float, out_dir: str) -> Callable[[DataFrame, int], None]:
    """Refit the elastic-net model of ``label`` after every day of deliveries.

    Sums of products give a fit, so a day costs only the sums of the records it
    changed: they are added to the totals of the day before, less those of the
    versions replaced. ``<out_dir>/totals`` keeps each day's sums and
    ``<out_dir>/models`` its model. A day that goes on in the next batch gets a
    new model there. Lines that come after a later day has been fitted count
    from that day on, so models of earlier days never change.
    """
    table = rental_table(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals = f"{out_dir}/totals/batch={batch_id:010d}"
        classified = R.classify_lines(batch).persist()
        try:
            _append(R.rejected_lines(classified), f"{out_dir}/quarantine", batch_id)
            good = R.good_records(classified)
            # A batch repeated after a crash may be in the table already; its totals were written first.
            if not path_exists(spark, f"{totals}/_SUCCESS"):
                last = _last_totals(spark, out_dir, batch_id)
                day = F.greatest(F.to_date("delivered_at"), F.lit(last and last["as_of"]).cast("date"))
                changes = day_changes(good.withColumn("as_of", day), table.read(good.select(*R.KEY).distinct()))
                sums = moments(changes, features, label, ["as_of", "sign"])
                # At most two rows of sums a day.
                rows = _running_totals([r.asDict() for r in sums.collect()], last)
                schema = StructType([f for f in sums.schema if f.name != "sign"])
                materialize(spark, spark.createDataFrame(rows, schema), totals)
            _append(solve_by_group(spark.read.parquet(totals), ["as_of"], features, reg, alpha), f"{out_dir}/models", batch_id)
            table.upsert(good, batch_id)
        finally:
            classified.unpersist()

    return handle


def _last_totals(spark: SparkSession, out_dir: str, batch_id: int) -> dict | None:
    """The latest day's sums among the batches before ``batch_id``."""
    folders = [f"{out_dir}/totals/{name}" for name in list_dirs(spark, f"{out_dir}/totals") if int(name.split("=")[1]) < batch_id]
    if not folders:
        return None
    # A day in two batches is complete in the later one.
    rows = spark.read.option("basePath", f"{out_dir}/totals").parquet(*folders)
    last = rows.orderBy(F.desc("as_of"), F.desc("batch")).first()
    return last and {k: v for k, v in last.asDict().items() if k != "batch"}


def _running_totals(changes: list[dict], last: dict | None) -> list[dict]:
    """Sums over all current records at the end of each changed day."""
    total, out = last or {}, {}
    for row in sorted(changes, key=lambda r: r["as_of"]):
        total = {k: total.get(k, 0) + row["sign"] * v for k, v in row.items() if k not in ("as_of", "sign")}
        out[row["as_of"]] = {"as_of": row["as_of"], **total}
    return list(out.values())


def daily_models(spark: SparkSession, out_dir: str) -> DataFrame:
    """(as_of, n_records, term, coefficient) of each day's model."""
    model = F.max_by(F.struct("n_records", "coefficient"), "batch").alias("model")
    return spark.read.parquet(f"{out_dir}/models").groupBy("as_of", "term").agg(model).select("as_of", "model.n_records", "term", "model.coefficient")


# ------------------------------------------------------- bankruptcy scores


BANKRUPTCY_SCHEMA = StructType(
    [
        StructField("line_no", LongType()),
        StructField("real_result", DoubleType()),
        StructField("probability", DoubleType()),
        StructField("predict_result", DoubleType()),
    ]
)


def bankruptcy_score_handler(weights: np.ndarray, out_dir: str) -> Callable[[DataFrame, int], None]:
    """Encode and score each good rating line; append scores, quarantine short lines."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append(RT.rejected(batch), f"{out_dir}/quarantine", batch_id)
        examples = RT.encode(batch)
        m = margin(RT.FEATURES, weights)
        scores = examples.select(
            "line_no",
            F.col("label").alias("real_result"),
            probability(m).alias("probability"),
            predicted_class(m).alias("predict_result"),
        )
        _append(scores, f"{out_dir}/scores", batch_id)

    return handle


# --------------------------------------------------------- probe assignment


ASSIGNMENT_SCHEMA = StructType(
    [StructField("probe_id", LongType()), StructField("cluster", IntegerType()), StructField("dist", DoubleType())]
)


def probe_assign_handler(centers: np.ndarray, out_dir: str) -> Callable[[DataFrame, int], None]:
    """Assign each good probe to its nearest fixed centre; append assignments."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = classify_points(batch)
        _append(rejected_points(rows, "probe_id"), f"{out_dir}/quarantine", batch_id)
        assigned = KM.assign(good_points(rows, "probe_id"), COORDS, centers)
        _append(assigned.select("probe_id", "cluster", "dist"), f"{out_dir}/assignments", batch_id)

    return handle
