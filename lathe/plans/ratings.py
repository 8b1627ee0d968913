"""Jobs over qualitative bankruptcy rating lines (table ``rating_lines``).

Lines are encoded into six ordinal ratings and a 0/1 outcome (1 = not
bankrupt); lines with fewer than seven fields are quarantined. The logistic
model has no intercept and no penalty. The train/test split is keyed on
``line_no`` with a seed, so it does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lathe.functions.text import split_literal
from lathe.operators import ratings as RT
from lathe.operators.evaluation import classification_summary
from lathe.operators.logistic import fit_logistic, margin, predicted_class
from lathe.operators.split import keyed_split
from lathe.operators.tables import write_by_status, write_table
from lathe.session import fresh_dir
from lathe.sources.readers import read_table

TABLE = "rating_lines"
SPLIT_SEED = 11
TRAIN_WEIGHT = 0.7
SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE, SCHEMA)


def ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Encode good lines; rejected ones land in the 'rejected' partition of ``<out_dir>/lines``.

    One scan writes both; the encoded good lines are read back from the table.
    """
    lines, good = RT.classify(raw_lines(spark, data_dir))
    encoded, _ = write_by_status(spark, lines, good, f"{out_dir}/lines")
    return encoded.select("line_no", *RT.FEATURES, "label")


def rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six ordinal features and the 0/1 outcome of every good rating line."""
    return ingest(spark, data_dir, fresh_dir(spark, "rating-ingest"))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line cut at commas (literal, no quoting), trailing empty tokens dropped."""
    tokens = split_literal(F.col("line"), ",")
    return raw_lines(spark, data_dir).select("line_no", tokens.alias("tokens"), F.size(tokens).alias("n_tokens"))


def keyed_split_sides(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """'train' or 'test' per good line, a function of seed and line_no only."""
    return keyed_split(RT.encode(raw_lines(spark, data_dir)), ["line_no"], seed, TRAIN_WEIGHT).select("line_no", "side")


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each raw code occurs in each field of the good lines."""
    return RT.value_counts(raw_lines(spark, data_dir))


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the no-intercept logistic model fitted on every good line."""
    weights = fit_logistic(RT.encode(raw_lines(spark, data_dir)), RT.FEATURES, "label")
    return spark.createDataFrame([(f, float(w)) for f, w in zip(RT.FEATURES, weights)], "feature string, weight double")


def bankruptcy_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted class counts for the model fitted on all lines."""
    examples = RT.encode(raw_lines(spark, data_dir))
    weights = fit_logistic(examples, RT.FEATURES, "label")
    pred = predicted_class(margin(RT.FEATURES, weights))
    return examples.groupBy(F.col("label").alias("real_result"), pred.alias("predict_result")).agg(
        F.count(F.lit(1)).alias("n")
    )


def bankruptcy_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the keyed 70 % side; actual and predicted class of every good line."""
    return predict_bankruptcy(spark, data_dir, fresh_dir(spark, "bankruptcy"))


def predict_bankruptcy(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Actual and predicted class of every good line, by a model of the train side.

    Rejected lines are quarantined in ``<out_dir>/lines``; the held-out rows go
    to ``<out_dir>/held-out`` as (real_result, predict_result).
    """
    scored = _scored_sides(ingest(spark, data_dir, out_dir))
    write_table(scored.where(F.col("side") == "test").select("real_result", "predict_result"), f"{out_dir}/held-out")
    return scored


def _scored_sides(examples: DataFrame) -> DataFrame:
    sided = keyed_split(examples, ["line_no"], SPLIT_SEED, TRAIN_WEIGHT)
    weights = fit_logistic(sided.where(F.col("side") == "train"), RT.FEATURES, "label")
    return sided.select(
        "line_no",
        "side",
        F.col("label").alias("real_result"),
        predicted_class(margin(RT.FEATURES, weights)).alias("predict_result"),
    )


def bankruptcy_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted class of every held-out rating line."""
    scored = _scored_sides(RT.encode(raw_lines(spark, data_dir)))
    return scored.where(F.col("side") == "test").drop("side")


def bankruptcy_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of the bankruptcy model on its held-out side."""
    return classification_summary(bankruptcy_holdout_predictions(spark, data_dir), "real_result", "predict_result")
