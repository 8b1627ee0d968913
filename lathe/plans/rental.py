"""Jobs over delivered hourly rental lines (table ``rental_hours``).

Every job takes a SparkSession and the folder holding the input tables and
returns a DataFrame. Jobs that the feed owners rely on for repair write their
tables under the session's checkpoint folder:

* typed records and quarantined lines (one pass, one table split by status),
* the merged current-record target (snapshots, re-runs change nothing),
* feature and score tables.

Downstream jobs (features, models) start from the *current records*: good
lines only, one row per (system_id, instant), the latest delivery winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators import rental as R
from lathe.operators.dictionary import distinct_values
from lathe.operators.evaluation import regression_errors
from lathe.operators.gradient import gradient_descent, gram_stats, predict_slots
from lathe.operators.linear import backtest, fit_elastic_net, fit_elastic_net_by_group, fit_elastic_net_path
from lathe.operators.onehot import (
    block_layout,
    category_dictionary as build_category_dictionary,
    feature_dimensions as dims_of,
    mixed_features as mixed_features_of,
    one_hot_slots,
    slots_column,
)
from lathe.operators.split import keyed_split, unit_hash
from lathe.operators.tables import UpsertTable, materialize, write_table
from lathe.session import fresh_dir
from lathe.sources.readers import read_table

TABLE = "rental_hours"
SAMPLE_SEED = 11
SPLIT_SEED = 11
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8
PATH_REG_PARAMS = [0.01, 0.03, 0.1, 0.3, 1.0, 3.0]


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery table, read with its declared schema."""
    return read_table(spark, data_dir, TABLE, R.RAW_SCHEMA)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current typed records: good lines, latest delivery per (system_id, instant)."""
    return R.current_records(raw_lines(spark, data_dir))


def stored_current(spark: SparkSession, data_dir: str, work_dir: str | None = None, quarantine: bool = True) -> DataFrame:
    """Store the current records as a table, for jobs that read them several times.

    With ``quarantine``, lines are parsed once into ``<work_dir>/lines`` (typed
    and rejected rows, split by status) and merged from there; the merged
    records go to ``<work_dir>/current``.
    """
    work = work_dir or fresh_dir(spark, "rental-current-records")
    if quarantine:
        good, _ = write_classified(spark, data_dir, work)
        records = R.latest_versions(good).select(*R.RECORD_COLUMNS)
    else:
        records = current(spark, data_dir)
    return materialize(spark, records, f"{work}/current")


def write_classified(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse once and write typed records and quarantined lines as one table.

    The table at ``<out_dir>/lines`` is partitioned by ``status`` ('good' or
    'rejected'); the two returned DataFrames read its two partitions.
    """
    classified = R.classify_lines(raw_lines(spark, data_dir))
    status = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("rejected"))
    write_table(classified.withColumn("status", status), f"{out_dir}/lines", ["status"])
    stored = spark.read.parquet(f"{out_dir}/lines")
    good = stored.where(F.col("status") == "good").select(*R.RECORD_COLUMNS, "line")
    bad = stored.where(F.col("status") == "rejected").select(
        "system_id", "station_id", "delivered_at", "line", "reason"
    )
    return good, bad


def rental_parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hourly records of every good line, repeats kept; bad lines quarantined."""
    good, _ = write_classified(spark, data_dir, fresh_dir(spark, "rental-parse"))
    return good.select(*R.RECORD_COLUMNS)


def rental_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that cannot be parsed, with the first reason that applies."""
    return R.rejected_lines(R.classify_lines(raw_lines(spark, data_dir)))


def rental_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines per (system_id, reason) with first and last delivery time."""
    bad = R.rejected_lines(R.classify_lines(raw_lines(spark, data_dir)))
    return bad.groupBy("system_id", "reason").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )


LATE_AFTER_SECONDS = 3600


def rental_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system: good deliveries, those arriving over an hour after their
    record hour, their share, and the largest delay in hours.

    The record hour is dteday at hr:00 (UTC). Sizes how long a stream must
    keep accepting corrections and how far back reruns reach.
    """
    good = R.good_records(R.classify_lines(raw_lines(spark, data_dir)))
    record_hour = F.unix_date("dteday").cast("bigint") * 86400 + F.col("hr").cast("bigint") * 3600
    delay = F.unix_seconds("delivered_at") - record_hour
    late = F.when(delay > LATE_AFTER_SECONDS, 1).otherwise(0)
    return good.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.sum(late).cast("bigint").alias("n_late"),
        (F.sum(late) / F.count(F.lit(1))).alias("late_share"),
        (F.max(delay) / F.lit(3600.0)).alias("max_delay_hours"),
    )


def merge_current(spark: SparkSession, data_dir: str, target: str, work_dir: str) -> DataFrame:
    """Merge all deliveries into the current-record table at ``target``.

    Bad lines go to the quarantine partition under ``work_dir``. A run adds to
    the table's change log only the records that are newer than the table's
    own, so a re-run over deliveries already merged adds nothing.
    """
    good, _ = write_classified(spark, data_dir, work_dir)
    table = UpsertTable(spark, target, R.latest_versions)
    stored = table.read()
    if stored is not None:
        good = materialize(spark, R.newer_versions(R.latest_versions(good), stored), f"{work_dir}/newer")
    if stored is None or not good.isEmpty():
        table.upsert(good, table.next_batch())
    return table.read()


def rental_current_hours(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One current record per (system_id, instant), later deliveries replacing earlier ones.

    Name the ``target`` table to merge into what earlier runs left there; by
    default the records are merged into a new one.
    """
    target = target or fresh_dir(spark, "rental-current")
    return merge_current(spark, data_dir, target, fresh_dir(spark, "rental-lines")).select(*R.RECORD_COLUMNS)


def rental_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of hours missing between two recorded hours of a station."""
    return R.feed_gaps(current(spark, data_dir))


def rental_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records whose cnt differs from casual + registered."""
    return R.count_mismatches(current(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n current records by (system_id, instant)."""
    return R.preview(current(spark, data_dir), n)


# ---------------------------------------------------------------- features


def distinct_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the eight categorical fields, in one pass."""
    return distinct_values(current(spark, data_dir), R.CATEGORICAL, "field")


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each categorical field's values numbered 0..k-1 in ascending text order."""
    return build_category_dictionary(current(spark, data_dir), R.CATEGORICAL)


def feature_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot width, numeric feature count and total feature length."""
    cur = current(spark, data_dir)
    return dims_of(build_category_dictionary(cur, R.CATEGORICAL), len(R.MEASURES))


def _layout(cur: DataFrame):
    return block_layout(build_category_dictionary(cur, R.CATEGORICAL), R.CATEGORICAL)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot slot positions of the eight category blocks per current record."""
    cur = stored_current(spark, data_dir, quarantine=False)
    return one_hot_slots(cur, _layout(cur), R.KEY)


def mixed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples: one-hot blocks then the four unscaled weather measures."""
    cur = stored_current(spark, data_dir, quarantine=False)
    return mixed_features_of(cur, _layout(cur), R.MEASURES, R.KEY, "cnt")


def assembled(cur: DataFrame) -> DataFrame:
    return cur.select(
        *R.KEY,
        F.col("cnt").cast("double").alias("cnt"),
        F.array(*[F.col(c).cast("double") for c in R.NUMERIC_FEATURES]).alias("features"),
    )


def assemble_rental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve raw numeric fields packed in order; written as a feature table."""
    out = fresh_dir(spark, "rental-features")
    write_table(assembled(current(spark, data_dir)), out)
    return spark.read.parquet(out)


# ------------------------------------------------------ gradient descent


def _descent(spark: SparkSession, data_dir: str, iterations: int = 20, step: float = 0.5):
    work = fresh_dir(spark, "rental-descent")
    cur = stored_current(spark, data_dir, work)
    dictionary = materialize(spark, build_category_dictionary(cur, R.CATEGORICAL), f"{work}/dictionary")
    write_table(dims_of(dictionary, len(R.MEASURES)), f"{work}/dimensions")
    layout = block_layout(dictionary, R.CATEGORICAL)
    examples = cur.select(*R.KEY, *R.MEASURES, "cnt", slots_column(layout).alias("slots")).withColumn(
        "y", F.col("cnt").cast("double")
    )
    stats = gram_stats(examples, "slots", R.MEASURES, "y", layout.width)
    weights, trace = gradient_descent(stats, iterations, step)
    return cur, examples, layout, weights, trace


def demand_one_hot_gd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-step gradient-descent demand model, scored on its training records."""
    _, examples, layout, weights, _ = _descent(spark, data_dir)
    pred = predict_slots(examples, weights, "slots", R.MEASURES, layout.width)
    return examples.select(*R.KEY, F.col("y").alias("cnt"), pred.alias("prediction"))


def gd_regression_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final gradient-descent weight of every feature slot."""
    _, _, layout, weights, _ = _descent(spark, data_dir)
    rows = [(slot, field, value, float(weights[slot])) for slot, field, value in layout.slot_labels()]
    rows += [(layout.width + i, m, None, float(weights[layout.width + i])) for i, m in enumerate(R.MEASURES)]
    return spark.createDataFrame(rows, "slot int, field string, value string, weight double")


def gd_regression_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per gradient-descent step: step size, mse and weight norms."""
    _, _, _, _, trace = _descent(spark, data_dir)
    rows = [(s.t, s.step_size, s.mse, s.weight_norm, s.delta_norm) for s in trace]
    return spark.createDataFrame(rows, "t int, step_size double, mse double, weight_norm double, delta_norm double")


# ------------------------------------------------------------ elastic net


def demand_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).withColumn("y", F.col("cnt").cast("double"))


def elastic_net_model(examples: DataFrame):
    return fit_elastic_net(examples, R.NUMERIC_FEATURES, "y", REG_PARAM, ELASTIC_NET_PARAM)


def demand_elastic_net_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net fitted on all records, scoring a seeded ~30 % sample of them."""
    examples = stored_current(spark, data_dir).withColumn("y", F.col("cnt").cast("double"))
    model = elastic_net_model(examples)
    sample = examples.where(unit_hash(SAMPLE_SEED, R.KEY, salt="sample:") < F.lit(0.3))
    return sample.select(*R.KEY, F.col("y").alias("cnt"), model.predict().alias("prediction"))


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and the twelve coefficients of the demand model."""
    model = elastic_net_model(demand_examples(spark, data_dir))
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def score_all(examples: DataFrame, model) -> DataFrame:
    pred = model.predict()
    return examples.select(
        *R.KEY, F.col("y").alias("cnt"), pred.alias("prediction"), (F.col("y") - pred).alias("residual")
    )


def elastic_net_score_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current record scored by the demand model; written as a score table."""
    examples = stored_current(spark, data_dir).withColumn("y", F.col("cnt").cast("double"))
    out = fresh_dir(spark, "rental-scores")
    write_table(score_all(examples, elastic_net_model(examples)), out)
    return spark.read.parquet(out)


def demand_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on a keyed 70 % side, report rmse, mae and r2 on the 30 % side."""
    sided = keyed_split(demand_examples(spark, data_dir), R.KEY, SPLIT_SEED)
    out = fresh_dir(spark, "rental-split")
    write_table(sided, out)  # each example's side is kept with it
    sided = spark.read.parquet(out)
    model = elastic_net_model(sided.where(F.col("side") == "train"))
    test = sided.where(F.col("side") == "test").withColumn("prediction", model.predict())
    errors = regression_errors(test, "y", "prediction")
    counts = sided.agg(
        F.sum(F.when(F.col("side") == "train", 1).otherwise(0)).cast("bigint").alias("n_train"),
        F.sum(F.when(F.col("side") == "test", 1).otherwise(0)).cast("bigint").alias("n_test"),
    )
    e = errors.first()
    return counts.select(
        "n_train",
        "n_test",
        F.lit(e["rmse"]).cast("double").alias("rmse"),
        F.lit(e["mae"]).cast("double").alias("mae"),
        F.lit(e["r2"]).cast("double").alias("r2"),
    )


def demand_day_ahead_job(spark: SparkSession, data_dir: str, cutoff: str = "2026-07-01") -> DataFrame:
    """Each station's hourly rentals from ``cutoff`` on, predicted a day ahead."""
    return forecast_day_ahead(spark, data_dir, fresh_dir(spark, "rental-day-ahead"), cutoff)


def forecast_day_ahead(spark: SparkSession, data_dir: str, out_dir: str, cutoff: str) -> DataFrame:
    """Elastic net on the demand fields and the same hour's rentals the day before.

    Fitted on records before ``cutoff``; records from then on are predicted.
    Their errors go to ``<out_dir>/errors``, beside those of repeating the day before.
    """
    records = stored_current(spark, data_dir, out_dir).where(F.col("station_id").isNotNull())
    hour = ["system_id", "station_id", "hr", "dteday"]
    before = records.groupBy(*hour).agg(F.sum("cnt").cast("double").alias("cnt_day_before"))
    pairs = records.join(before.withColumn("dteday", F.date_add("dteday", 1)), hour)
    pairs = materialize(spark, pairs.withColumn("y", F.col("cnt").cast("double")), f"{out_dir}/pairs")
    features = [*R.NUMERIC_FEATURES, "cnt_day_before"]
    day = F.lit(cutoff).cast("date")
    model = fit_elastic_net(pairs.where(F.col("dteday") < day), features, "y", REG_PARAM, ELASTIC_NET_PARAM)
    test = pairs.where(F.col("dteday") >= day).withColumn("prediction", model.predict())
    errors = [regression_errors(test, "y", p).withColumn("forecast", F.lit(p)) for p in ("prediction", "cnt_day_before")]
    write_table(errors[0].unionByName(errors[1]), f"{out_dir}/errors")
    return test.select(*R.KEY, F.col("y").alias("cnt"), "cnt_day_before", "prediction")


def demand_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the demand model in each month, fitted on all records before that month."""
    examples = stored_current(spark, data_dir).withColumn("y", F.col("cnt").cast("double"))
    examples = examples.withColumn("month", F.trunc("dteday", "month"))
    return backtest(examples, "month", R.NUMERIC_FEATURES, "y", REG_PARAM, ELASTIC_NET_PARAM).withColumnRenamed("mean_label", "mean_cnt")


def elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the demand model for a range of penalty strengths."""
    fits = fit_elastic_net_path(demand_examples(spark, data_dir), R.NUMERIC_FEATURES, "y", PATH_REG_PARAMS, ELASTIC_NET_PARAM)
    rows = [(float(reg), term, value) for reg, model in fits for term, value in model.terms()]
    return spark.createDataFrame(rows, "reg_param double, term string, coefficient double")


def per_system_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """One elastic-net demand model per rental system."""
    return fit_elastic_net_by_group(
        demand_examples(spark, data_dir), ["system_id"], R.NUMERIC_FEATURES, "y", REG_PARAM, ELASTIC_NET_PARAM
    )
