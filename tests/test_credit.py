"""Credit typing, quarantine, evaluation and forests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lathe.operators import credit as C
from lathe.operators import forest as RF
from lathe.operators.evaluation import classification_summary, majority_baseline
from lathe.operators.tables import write_by_status
from lathe.plans import credit as P
from lathe.plans import credit_sql as SQL
from lathe.session import fresh_dir
from lathe.sources.readers import string_schema
from tests.conftest import as_multiset, duck

GOOD = ["1", "2", "24", "2", "3", "1000", "1", "3", "4", "3", "1", "2", "2", "35", "3", "1", "1", "3", "1", "1", "1"]


def made_up_rows(spark):
    # Made-up applications with the kinds of dirt the CSV feed carries.
    rows = [
        GOOD + ["A00-1"],
        [" 1 ", *GOOD[1:], "A00-2"],
        ["1", "3.0", *GOOD[2:], None],
        ["0", "?", *GOOD[2:], "A00-4"],
        ["1", "2", None, *GOOD[3:], "A00-5"],
        ["1", *GOOD[1:20], "1,5", "A00-6"],
        C.ALL_COLUMNS,  # a repeated header row
        ["-1", "+2", *GOOD[2:], "A00-8"],
    ]
    return spark.createDataFrame(rows, string_schema(C.ALL_COLUMNS))


def test_classify_names_first_bad_column(spark):
    cls = C.classify_rows(made_up_rows(spark))
    good = C.good_rows(cls).collect()
    assert sorted(r[C.REF] or "" for r in good) == ["", "A00-1", "A00-2", "A00-8"]
    assert {r[C.REF]: r["balance"] for r in good}[None] == 3.0
    bad = {(r[C.REF], r["bad_column"], r["bad_value"]) for r in C.rejected_rows(cls).collect()}
    assert bad == {
        ("A00-4", "balance", "?"),
        ("A00-5", "duration", None),
        ("A00-6", "foreign_worker", "1,5"),
        (C.REF, "creditability", "creditability"),
    }


def test_rows_are_checked_as_a_whole(spark):
    # One pattern for a row and one for the cells of a bad row, not several for each of the 21 cells.
    plan = C.classify_rows(made_up_rows(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") <= 2
    # A made-up row whose commas could pass for borders between cells.
    moved = spark.createDataFrame([["1,2", *GOOD[2:20], "1", None, "A00-9"]], string_schema(C.ALL_COLUMNS))
    assert C.rejected_rows(C.classify_rows(moved)).collect() == [("A00-9", "creditability", "1,2")]


def test_binding_is_positional_and_needs_21_columns(spark):
    extra = spark.createDataFrame([GOOD + ["9", "A"]], string_schema([f"c{i}" for i in range(23)]))
    row = C.good_rows(C.classify_rows(extra.withColumnRenamed("c22", C.REF))).first()
    assert row["foreign_worker"] == 1.0
    short = spark.createDataFrame([GOOD[:20]], string_schema([f"c{i}" for i in range(20)]))
    with pytest.raises(ValueError):
        C.classify_rows(short)


def test_rebase_shifts_only_one_based_codes(spark):
    typed = C.good_rows(C.classify_rows(made_up_rows(spark))).where(F.col(C.REF) == "A00-1")
    r = C.rebase_codes(typed).first()
    assert (r["balance"], r["duration"], r["savings"], r["age"], r["foreign_worker"]) == (1.0, 24.0, 0.0, 35.0, 0.0)


def test_weighted_f1_hand_example(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 0.0), (1.0, 0.0)], "label double, prediction double")
    r = classification_summary(df).first()
    assert r["accuracy"] == 0.75 and r["weighted_f1"] == pytest.approx(9 / 14)
    m = majority_baseline(df, "label").first()
    assert m["majority_value"] == 0.0 and m["weighted_f1"] == pytest.approx(9 / 14)


def test_majority_ties_go_to_smaller_value(spark):
    df = spark.createDataFrame([(1.0,), (0.0,)], "label double")
    assert majority_baseline(df, "label").first()["majority_value"] == 0.0


def test_label_index_swaps_when_one_is_majority(spark, sf01):
    idx = {r["creditability"]: r["label"] for r in P.label_index(spark, sf01).collect()}
    assert idx == {1.0: 0.0, 0.0: 1.0}


def test_forest_predictions_are_probabilities(spark, sf01):
    pred = P.forest_predict(spark, sf01)
    bad = pred.where(F.abs(F.col("probability_0") + F.col("probability_1") - 1.0) > 1e-9).count()
    assert bad == 0
    wrong = pred.where(
        F.col("prediction") != F.when(F.col("probability_1") > F.col("probability_0"), 1.0).otherwise(0.0)
    ).count()
    assert wrong == 0
    mapping = {r["creditability"]: r["label"] for r in P.label_index(spark, sf01).collect()}
    pairs = {(r["creditability"], r["label"]) for r in pred.select("creditability", "label").distinct().collect()}
    assert all(mapping[c] == lab for c, lab in pairs)
    ex = P.examples(spark, sf01)
    assert ex.where("side = 'test'").count() == pred.count()


def side(ex, name):
    return ex.where(F.col("side") == name)


def same_trees(a, b):
    return all(np.array_equal(getattr(a, k), getattr(b, k)) for k in ("feature", "cut", "counts", "gain"))


def test_deeper_forest_beats_majority_class(spark, sf01):
    ex = P.examples(spark, sf01)
    model = RF.fit(RF.training_rows(side(ex, "train"), C.FEATURES), RF.ForestParams(num_trees=60, max_depth=10, max_bins=31))
    f1 = classification_summary(RF.predict(model, side(ex, "test"), C.FEATURES), "label", "prediction").first()["weighted_f1"]
    assert f1 > majority_baseline(side(ex, "test"), "label").first()["weighted_f1"]


def test_forest_scores_like_spark_ml(spark, sf01):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    ex = VectorAssembler(inputCols=C.FEATURES, outputCol="features").transform(P.examples(spark, sf01))
    other = RandomForestClassifier(numTrees=40, maxDepth=6, maxBins=32, featureSubsetStrategy="5", seed=1).fit(side(ex, "train"))
    ours = RF.fit(RF.training_rows(side(ex, "train"), C.FEATURES), RF.ForestParams(num_trees=40, max_depth=6))
    scores = [
        classification_summary(df, "label", "prediction").first()["accuracy"]
        for df in (other.transform(side(ex, "test")), RF.predict(ours, side(ex, "test"), C.FEATURES))
    ]
    assert abs(scores[0] - scores[1]) < 0.03


def test_trees_depend_on_neither_layout_nor_tasks(spark, sf001):
    train = side(P.examples(spark, sf001), "train")
    fits = [RF.fit(RF.training_rows(train.repartition(n), C.FEATURES, partitions=tasks), RF.ForestParams(max_depth=5)) for n, tasks in ((1, 3), (5, 7))]
    assert same_trees(*fits)


def test_tasks_hold_few_rows_at_a_time(spark, sf001, monkeypatch):
    rows = RF.training_rows(side(P.examples(spark, sf001), "train"), C.FEATURES, partitions=2).cache()
    whole = RF.fit(rows, RF.BASELINE)
    monkeypatch.setattr(RF, "BLOCK_ROWS", 50)
    batches = pa.Table.from_pandas(rows.toPandas(), preserve_index=False).to_batches()
    sizes = [len(x) for x, _ in RF._examples(iter(batches), [np.array([0.5])] * len(C.FEATURES))]
    assert sum(sizes) == rows.count() and max(sizes) < 100
    assert same_trees(whole, RF.fit(rows, RF.BASELINE))
    rows.unpersist()


def test_no_open_applications_give_no_rows(spark, sf001):
    none = P.raw_rows(spark, sf001).limit(0)
    for part in write_by_status(spark, none, F.col("age").isNull(), fresh_dir(spark, "no-rows")):
        assert part.columns == none.columns and part.count() == 0


def test_passes_over_few_trees_give_the_same_forest(spark, sf001, monkeypatch):
    rows = RF.training_rows(side(P.examples(spark, sf001), "train"), C.FEATURES, partitions=2).cache()
    whole = RF.fit(rows, RF.BASELINE)
    monkeypatch.setattr(RF, "HELD_COUNTS", 1)  # one tree at a time
    assert same_trees(whole, RF.fit(rows, RF.BASELINE))
    rows.unpersist()


def test_splits_are_the_best_ones(spark):
    """Every node of a small tree against all splits tried one by one."""
    r = np.random.default_rng(5)
    x = r.integers(0, 6, (200, 3)).astype(float)
    y = ((x[:, 0] > 2) ^ (r.random(200) < 0.2)).astype(int)
    df = spark.createDataFrame([(*map(float, row), float(label)) for row, label in zip(x, y)], "a double, b double, c double, label double")
    for impurity in ("gini", "entropy"):
        p = RF.ForestParams(num_trees=2, max_depth=3, impurity=impurity, feature_subset=3)
        rows = RF.training_rows(df, ["a", "b", "c"], partitions=3)
        forest, drawn = RF.fit(rows, p), rows.toPandas()
        x, y = np.stack(drawn["x"]), drawn["label"].to_numpy()

        def loss(w):
            share = np.bincount(y, w, 2) / max(1, w.sum())
            return w.sum() * (1 - (share**2).sum() if impurity == "gini" else -sum(s * np.log2(s) for s in share if s))

        for t in range(2):
            reached = {1: RF.draws(drawn["key"].to_numpy(), drawn["n"].to_numpy(), t, p.seed)}
            for node in range(1, 8):
                if node not in reached:
                    continue
                w = reached[node]
                assert forest.counts[t, node].tolist() == np.bincount(y, w, 2).astype(int).tolist()
                tried = [(loss(w) - loss(w * (x[:, f] <= v)) - loss(w * (x[:, f] > v))) for f in range(3) for v in np.arange(0.5, 5)]
                f = forest.feature[t, node]
                assert forest.gain[t, node] == pytest.approx(max(0, *tried), abs=1e-6)
                if f >= 0:
                    left = x[:, f] <= forest.cut[t, node]
                    reached[2 * node], reached[2 * node + 1] = w * left, w * ~left


def test_rows_that_trees_of_several_folds_share_are_counted_once():
    feature, cut = np.array([[-1, 0, -1, -1]] * 3), np.array([[0, 1, 0, 0], [0, 1, 0, 0], [0, 2, 0, 0]])  # the third tree cuts elsewhere
    group = RF.Alike(feature, cut, [np.array([2, 3])] * 3, [0, 1, 2], 1)
    bins, fold = np.array([[0, 1, 2, 3] * 4]), np.repeat(np.arange(4), 4)
    counts, counted = np.zeros((1, len(group.nodes)), int), []
    for tree, places in enumerate(group.places):
        place = places[group.reached(tree, bins, 1), group.columns(fold)]
        counted.append(int((place >= 0).sum()))
        np.add.at(counts[0], place[place >= 0], 1)
    assert counted == [16, 0, 12]
    assert [n[0].tolist() for n in group.of_trees(counts)] == [[6, 6], [6, 6], [9, 3]]


def test_counts_take_four_bytes_until_they_need_more():
    totals = RF.Totals(np.array([3, 2]))
    totals.add(iter([np.array([1.0, 2.0]), np.array([3.0])]), 3)
    assert sum(part.nbytes for part in totals.parts) == 5 * 4
    totals.add(iter([np.array([0.0, 2.0**32 - 1]), np.array([2.0**32 - 1])]), 2**32 - 1)
    assert [part.tolist() for part in totals.parts] == [[1, 2**32 + 1, 0], [2**32 + 2, 0]]


def test_nodes_keep_only_the_features_that_they_try():
    tried = RF.candidates(np.arange(512, 1024), 0, 7, 20, 5)
    assert tried.shape == (512, 5) and tried.base is None
    same = RF.Alike(np.full((2, 2), -1), np.zeros((2, 2), int), [np.array([1])] * 2, [0, 1], 0)
    assert same.places.itemsize == 4


def test_folds_grown_together_equal_folds_grown_alone(spark, sf001):
    with P.training(P.examples(spark, sf001), 2) as rows:
        cuts = RF.split_points(rows, 1, [8])[8]
        together = RF.grow(rows, RF.ForestParams(2, 4), cuts, 2, [0, 1, 2])
        for fold, forest in together.items():
            assert same_trees(forest, RF.grow(rows, RF.ForestParams(2, 4), cuts, 2, [fold])[fold])


def test_draws_are_poisson():
    keys = np.arange(200_000)
    for n in (1, 7, 400):
        got = RF.draws(keys, np.full(len(keys), n), 3, 1)
        assert got.mean() == pytest.approx(n, rel=0.02) and got.var() == pytest.approx(n, rel=0.03)


def test_saved_forest_scores_the_same(spark, sf001):
    ex = P.examples(spark, sf001)
    model = RF.fit(RF.training_rows(side(ex, "train"), C.FEATURES))
    folder = fresh_dir(spark, "saved-forest")
    model.save(spark, folder)
    assert same_trees(model, RF.Forest.load(spark, folder))


def test_grid_search_resumes_from_saved_candidates(spark, sf001, monkeypatch):
    rows = RF.training_rows(side(P.examples(spark, sf001), "train"), C.FEATURES, "fold").cache()
    grid = [RF.ForestParams(num_trees=3, max_depth=2), RF.ForestParams(num_trees=4, max_depth=3)]
    folder = fresh_dir(spark, "grid-test")
    first = RF.grid_search(rows, P.FOLDS, grid, folder)
    # Settings read off a larger forest score like a forest of their own.
    alone = RF.cross_validate(rows, P.FOLDS, grid[0])
    assert first[0][1] == pytest.approx(sum(r.f1 for r in alone) / P.FOLDS)
    monkeypatch.setattr(RF, "evaluate", None)  # nothing is evaluated again
    assert RF.grid_search(rows, P.FOLDS, grid, folder) == first
    rows.unpersist()
    assert spark.read.parquet(f"{folder}/*").count() == 2
    assert RF.best_candidate([(grid[0], 0.5), (grid[1], 0.5)]) == grid[0]


def test_cross_validation_folds_cover_train_side(spark, sf001):
    rows = P.cross_validate(spark, sf001).collect()
    n_train = P.examples(spark, sf001).where("side = 'train'").count()
    assert len(rows) == 10 and sum(r["n_validate"] for r in rows) == n_train
    assert len({r["n_fit"] + r["n_validate"] for r in rows}) == 1
    assert all(0.0 <= r["f1"] <= 1.0 for r in rows)


CASES = [
    (P.credit_ingest, SQL.CREDIT_INGEST_SQL),
    (P.credit_rejected_rows, SQL.CREDIT_REJECTED_ROWS_SQL),
    (P.rebase_codes, SQL.REBASE_CODES_SQL),
    (P.assemble_credit_features, SQL.ASSEMBLE_CREDIT_FEATURES_SQL),
    (P.label_index, SQL.LABEL_INDEX_SQL),
    (P.majority_class_baseline, SQL.MAJORITY_CLASS_BASELINE_SQL),
    (P.weighted_f1, SQL.WEIGHTED_F1_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_duckdb_sql(spark, odd, job, sql):
    assert as_multiset(job(spark, odd).collect()) == as_multiset(duck(odd).execute(sql).fetchall())


def test_quantiles_are_within_rank_error(spark, sf01):
    typed = P.typed_rows(spark, sf01)
    n = typed.count()
    for r in P.approx_feature_quantiles(spark, sf01).collect():
        values = sorted(x[0] for x in typed.select(r["feature"]).collect())
        target = -(-r["p"] * n // 1)
        lo = values.index(r["value"]) + 1
        hi = len(values) - values[::-1].index(r["value"])
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_fingerprint_changes_with_the_data(spark):
    a = spark.createDataFrame([(1.0, "x"), (2.0, "y")], "v double, s string")
    b = spark.createDataFrame([(2.0, "y"), (1.0, "x")], "v double, s string")
    c = spark.createDataFrame([(1.0, "x"), (2.0, "z")], "v double, s string")
    assert RF.fingerprint(a, ["v", "s"]) == RF.fingerprint(b, ["v", "s"])
    assert RF.fingerprint(a, ["v", "s"]) != RF.fingerprint(c, ["v", "s"])


def test_grid_and_tuned_job_laws(spark, sf001):
    grid = P.grid_search(spark, sf001).collect()
    assert len(grid) == 16 and sum(r["is_best"] for r in grid) == 1
    best = next(r for r in grid if r["is_best"])
    assert best["avg_f1"] == max(r["avg_f1"] for r in grid)
    first_best = next(r for r in grid if r["avg_f1"] == best["avg_f1"])
    assert first_best == best
    job = P.credit_forest_job(spark, sf001).first()
    assert 0.0 <= job["baseline_f1"] <= 1.0 and 0.0 <= job["tuned_f1"] <= 1.0
    assert (job["best_max_bins"], job["best_num_trees"], job["best_max_depth"], job["best_impurity"]) == (
        best["max_bins"], best["num_trees"], best["max_depth"], best["impurity"]
    )
    assert job["n_train"] + job["n_test"] == P.typed_rows(spark, sf001).count()


def test_tuned_forest_reports(spark, sf001):
    importance = {r["feature"]: r["importance"] for r in P.forest_feature_importance(spark, sf001).collect()}
    assert list(importance) == C.FEATURES and min(importance.values()) >= 0 and sum(importance.values()) == pytest.approx(1)
    ex = P.examples(spark, sf001)
    n_test, n_good = side(ex, "test").count(), side(ex, "test").where("creditability = 1").count()
    cutoffs = P.credit_cutoff_table(spark, sf001).orderBy("cutoff_pct").collect()
    assert [r["cutoff_pct"] for r in cutoffs] == list(range(0, 101, 5))
    assert all(sum(r[1:]) == n_test and r["good_accepted"] + r["good_declined"] == n_good for r in cutoffs)
    assert cutoffs[0]["good_declined"] == cutoffs[0]["bad_declined"] == 0
    for name in ("good_accepted", "bad_accepted"):
        assert [r[name] for r in cutoffs] == sorted((r[name] for r in cutoffs), reverse=True)
    for r in P.credit_decline_reasons_job(spark, sf001).collect():
        assert r["base"] + sum(r["contributions"]) == pytest.approx(r["probability"])
        assert r["main_reason"] == C.FEATURES[r["contributions"].index(min(r["contributions"]))]


def test_a_deciding_feature_is_the_most_important(spark):
    rows = [(float(i % 2), float(i % 7), float(i % 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "decides double, noise double, label double")
    forest = RF.fit(RF.training_rows(df, ["decides", "noise"]), RF.BASELINE)
    assert forest.importances(2)[0] > 0.9


def test_open_applications(spark, sf01, tmp_path):
    # Made-up applications: the outcome is unknown, and one of them lacks a feature.
    known = spark.read.parquet(f"{sf01}/credit_rows.parquet").limit(300).select(*C.ALL_COLUMNS)
    waiting = [[None, *GOOD[1:], "W1"], ["?", *GOOD[1:], "W2"], [None, None, *GOOD[2:], "W3"], C.ALL_COLUMNS]
    known = known.where(F.col(C.LABEL).rlike("^ *[01](\\.0)? *$"))
    known.unionByName(spark.createDataFrame(waiting, string_schema(C.ALL_COLUMNS))).write.parquet(f"{tmp_path}/credit_rows.parquet")
    got = {r[C.REF]: (r["prediction"], r["probability"]) for r in P.credit_open_applications_job(spark, str(tmp_path)).collect()}
    assert set(got) == {"W1", "W2"} and got["W1"] == got["W2"]
    assert got["W1"][0] in (0.0, 1.0) and 0.5 <= got["W1"][1] <= 1
