"""Jobs over credit applications read from CSV (table ``credit_rows``).

Good rows are typed to 21 doubles (label and 20 features); bad rows are
quarantined with the first offending column. The label is indexed by falling
frequency before any split, so the majority class is 0.0. The 70/30 split and
the cross-validation folds are keyed hashes of the row content: the rows have
no unique key, and exact copies then always land on the same side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators import credit as C
from lathe.operators import forest as RF
from lathe.operators.evaluation import classification_summary, confusion_list, f1_from_counts, majority_baseline
from lathe.operators.split import content_key, fold_column, unit_hash
from lathe.operators.tables import write_by_status, write_table
from lathe.session import checkpoint_root, fresh_dir
from lathe.sources.readers import read_table, string_schema

TABLE = "credit_rows"
SPLIT_SEED = 5043
FOLD_SEED = 5043
TRAIN_WEIGHT = 0.7
FOLDS = 10
QUANTILE_FEATURES = ["duration", "amount", "age"]
QUANTILE_PROBS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
QUANTILE_ACCURACY = 10_000


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE, string_schema(C.ALL_COLUMNS))


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.good_rows(C.classify_rows(raw_rows(spark, data_dir)))


def credit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows typed to doubles (copies kept); bad rows written to quarantine."""
    return ingest(spark, data_dir, fresh_dir(spark, "credit-ingest"))


def ingest(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Good rows; the 'rejected' part of ``<out>/rows`` keeps bad rows with their original cells."""
    classified = C.classify_rows(raw_rows(spark, data_dir))
    status = F.when(F.col("bad_column").isNull(), F.lit("good")).otherwise(F.lit("rejected"))
    rows = classified.withColumn("status", status)
    write_table(rows, f"{out}/rows", ["status"])
    stored = spark.read.schema(rows.schema).parquet(f"{out}/rows")
    return stored.where(F.col("status") == "good").select(*C.ALL_COLUMNS)


def credit_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that cannot be typed, with the first offending column and its cell."""
    return C.rejected_rows(C.classify_rows(raw_rows(spark, data_dir)))


def rebase_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows with the 1-based category codes shifted to 0-based."""
    return C.rebase_codes(typed_rows(spark, data_dir))


def assemble_credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 features after the label, in order, as one array per application."""
    return C.feature_array(typed_rows(spark, data_dir))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """creditability -> label by falling frequency (majority -> 0.0)."""
    return RF.label_index(typed_rows(spark, data_dir), C.LABEL)


def majority_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of always predicting the most frequent class."""
    return majority_baseline(typed_rows(spark, data_dir), C.LABEL)


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of the rule 'creditworthy when balance >= 3'."""
    typed = typed_rows(spark, data_dir).select(
        F.col(C.LABEL).alias("label"), F.when(F.col("balance") >= 3, 1.0).otherwise(0.0).alias("prediction")
    )
    return classification_summary(typed, "label", "prediction")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of duration, amount and age (rank error <= n / 10000)."""
    typed = typed_rows(spark, data_dir)
    aggs = [
        F.percentile_approx(F.col(f), QUANTILE_PROBS, QUANTILE_ACCURACY).alias(f) for f in QUANTILE_FEATURES
    ]
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.arrays_zip(probs.alias("p"), F.col(f).alias("value")).alias("pv"))
            for f in QUANTILE_FEATURES
        ]
    )
    return (
        typed.agg(*aggs)
        .select(F.inline(rows))
        .select("feature", F.inline("pv"))
        .select("feature", F.col("p").cast("double"), F.col("value").cast("double"))
    )


# ------------------------------------------------------------------ forests
# ``partitions`` is the number of tasks that a fit uses (default: the session's
# parallelism); it does not change the trees.


def class_values(spark: SparkSession, data_dir: str) -> list[float]:
    """The values of creditability by label; the first is the most frequent."""
    mapping = RF.label_mapping(RF.label_index(typed_rows(spark, data_dir), C.LABEL), C.LABEL)
    return sorted(mapping, key=mapping.get)


def examples(spark: SparkSession, data_dir: str, values: list[float] | None = None) -> DataFrame:
    """Typed rows with label, side and fold."""
    typed = typed_rows(spark, data_dir)
    mapping = {v: float(i) for i, v in enumerate(values or class_values(spark, data_dir))}
    labelled = RF.with_label(typed, C.LABEL, mapping).withColumn("_key", content_key(typed, C.ALL_COLUMNS))
    return labelled.withColumn(
        "side", F.when(unit_hash(SPLIT_SEED, ["_key"]) < TRAIN_WEIGHT, "train").otherwise("test")
    ).withColumn("fold", fold_column(FOLD_SEED, ["_key"], FOLDS))


@contextmanager
def training(ex: DataFrame, partitions: int | None = None) -> Iterator[DataFrame]:
    """The training side as input of a fit, cached meanwhile."""
    rows = RF.training_rows(ex.where(F.col("side") == "train"), C.FEATURES, "fold", partitions).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def fit_baseline(ex: DataFrame, partitions: int | None = None) -> RF.Forest:
    """The baseline forest fitted on the train side."""
    with training(ex, partitions) as rows:
        return RF.fit(rows, RF.BASELINE)


def forest_predict(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Baseline forest fitted on the train side, applied to the test side."""
    ex = examples(spark, data_dir)
    scored = RF.predict(fit_baseline(ex, partitions), ex.where(F.col("side") == "test"), C.FEATURES)
    chance = [F.col("probabilities")[i].alias(f"probability_{i}") for i in range(2)]
    return scored.select(C.REF, C.LABEL, "label", *chance, "prediction")


def forest_fit(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """The baseline forest's trees: size, depth and every node's rule, by node number."""
    forest = fit_baseline(examples(spark, data_dir), partitions)
    rows = []
    for t, (features, cuts, counts) in enumerate(zip(forest.feature, forest.cut, forest.counts)):
        nodes = np.flatnonzero(counts.sum(axis=1)).tolist()
        rule = lambda i: f"{C.FEATURES[features[i]]} <= {cuts[i]:g} ? {2 * i} : {2 * i + 1}" if features[i] >= 0 else f"counts {counts[i].tolist()}"
        rows.append((t, len(nodes), max(nodes, default=1).bit_length() - 1, "\n".join(f"{i}: {rule(i)}" for i in nodes)))
    return spark.createDataFrame(rows, "tree int, num_nodes int, depth int, structure string")


def cross_validate(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """10-fold cross-validated weighted F1 of the baseline forest on the train side."""
    with training(examples(spark, data_dir), partitions) as rows:
        folds = RF.cross_validate(rows, FOLDS, RF.BASELINE)
    return spark.createDataFrame([(r.fold, r.n_fit, r.n_validate, r.f1) for r in folds], "fold int, n_fit bigint, n_validate bigint, f1 double")


def _search(spark: SparkSession, data_dir: str, rows: DataFrame) -> list[tuple[RF.ForestParams, float]]:
    digest = hashlib.sha1(f"{data_dir}|{SPLIT_SEED}|{FOLD_SEED}|{FOLDS}".encode()).hexdigest()[:12]
    tag = RF.fingerprint(rows, ["key", "fold", "n"])
    return RF.grid_search(rows, FOLDS, RF.default_grid(), f"{checkpoint_root(spark)}/credit-grid-{digest}", tag=tag)


def grid_search(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Mean 10-fold weighted F1 of the 16 grid settings; the winner is marked.

    Finished candidates are saved under the checkpoint folder, so a restarted
    search skips them; the winner is refitted on the whole train side and the
    model saved next to them.
    """
    with training(examples(spark, data_dir), partitions) as rows:
        results = _search(spark, data_dir, rows)
        best = RF.best_candidate(results)
        RF.fit(rows, best).save(spark, fresh_dir(spark, "credit-best-forest"))
    rows = [(p.max_bins, p.num_trees, p.max_depth, p.impurity, s, p == best) for p, s in results]
    return spark.createDataFrame(
        rows, "max_bins int, num_trees int, max_depth int, impurity string, avg_f1 double, is_best boolean"
    )


def fit_tuned(spark: SparkSession, data_dir: str, ex: DataFrame, partitions: int | None = None) -> RF.Forest:
    """The forest with the best grid settings, fitted on the whole train side."""
    with training(ex, partitions) as rows:
        return RF.fit(rows, RF.best_candidate(_search(spark, data_dir, rows)))


def forest_feature_importance(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """How much each feature contributes to the tuned forest's decisions; shares of 1."""
    forest = fit_tuned(spark, data_dir, examples(spark, data_dir), partitions)
    rows = list(zip(C.FEATURES, forest.importances(len(C.FEATURES)).tolist()))
    return spark.createDataFrame(rows, "feature string, importance double")


CUTOFFS = range(0, 101, 5)


def _good_chance(values: list[float]) -> Column:
    """The forest's probability that creditability is 1; 0 where no application had that value."""
    return F.col("probabilities")[values.index(1.0)] if 1.0 in values else F.lit(0.0)


def credit_cutoff_table(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Good and bad held-out applications accepted and declined at each probability cut-off, in percent."""
    values = class_values(spark, data_dir)
    ex = examples(spark, data_dir, values)
    scored = RF.predict(fit_tuned(spark, data_dir, ex, partitions), ex.where(F.col("side") == "test"), C.FEATURES)
    return RF.accepted_at(scored.select((F.col(C.LABEL) == 1).alias("good"), _good_chance(values).alias("p")), CUTOFFS)


def credit_decline_reasons_job(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """For every held-out application that the tuned forest declines: how much each feature moved its decision."""
    values = class_values(spark, data_dir)
    ex = examples(spark, data_dir, values)
    forest = fit_tuned(spark, data_dir, ex, partitions)
    scored = RF.predict(forest, ex.where(F.col("side") == "test"), C.FEATURES)
    declined = scored.where(F.col("prediction") != (values.index(1.0) if 1.0 in values else -1))
    if 1.0 in values:
        explained = RF.contributions(forest, declined, C.FEATURES, values.index(1.0))
    else:
        explained = declined.withColumns({"base": F.lit(0.0), "contributions": F.array(*[F.lit(0.0)] * len(C.FEATURES))})
    least = F.array_min("contributions")
    reason = F.when(least < 0, F.element_at(F.array(*map(F.lit, C.FEATURES)), F.array_position("contributions", least).cast("int")))
    return explained.select(C.REF, _good_chance(values).alias("probability"), "base", "contributions", reason.alias("main_reason"))


def credit_open_applications_job(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Applications whose outcome is unknown, scored by a tuned forest that learned from all known ones.

    The fitted forest is saved and read back for scoring, so later applications
    can be scored with the same model. Open applications with unusable features
    are set aside in a table of their own.
    """
    values, out = class_values(spark, data_dir), fresh_dir(spark, "credit-open")
    ex = examples(spark, data_dir, values)
    with training(ex, partitions) as rows:
        best = RF.best_candidate(_search(spark, data_dir, rows))
    known = RF.training_rows(ex, C.FEATURES, partitions=partitions).persist()
    try:
        RF.fit(known, best).save(spark, f"{out}/model")
    finally:
        known.unpersist()
    waiting = C.open_applications(raw_rows(spark, data_dir))
    usable, _ = write_by_status(spark, waiting, F.col("bad_column").isNull(), f"{out}/applications")
    scored = RF.predict(RF.Forest.load(spark, f"{out}/model"), usable, C.FEATURES)
    value = F.element_at(F.array(*map(F.lit, values)), F.col("prediction").cast("int") + 1)
    return scored.select(C.REF, value.alias("prediction"), F.array_max("probabilities").alias("probability"))


def credit_forest_job(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Baseline and grid-tuned forests scored by weighted F1 on one held-out side."""
    ex = examples(spark, data_dir)
    test = ex.where(F.col("side") == "test")
    with training(ex, partitions) as rows:
        best = RF.best_candidate(_search(spark, data_dir, rows))
        n_train = rows.agg(F.sum("n")).first()[0] or 0
        pairs = [confusion_list(RF.predict(RF.fit(rows, p), test, C.FEATURES)) for p in (RF.BASELINE, best)]
    (n_test, _, baseline), (_, _, tuned) = map(f1_from_counts, pairs)
    row = (n_train, n_test, baseline, tuned, best.max_bins, best.num_trees, best.max_depth, best.impurity)
    return spark.createDataFrame(
        [row],
        "n_train bigint, n_test bigint, baseline_f1 double, tuned_f1 double, best_max_bins int, "
        "best_num_trees int, best_max_depth int, best_impurity string",
    )
