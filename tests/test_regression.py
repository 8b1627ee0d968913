"""Elastic net from moments and gradient descent from the Gram matrix."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from lathe.operators import rental as R
from lathe.operators.gradient import gradient_descent, gram_stats, predict_slots
from lathe.operators.linear import backtest, fit_elastic_net, fit_elastic_net_by_group, fit_elastic_net_path, moments, solve_by_group, solve_elastic_net
from lathe.plans import rental as P


def synthetic(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4)) * [1.0, 5.0, 0.1, 2.0]
    y = 3.0 + x @ [2.0, -0.5, 10.0, 0.0] + rng.normal(size=n)
    rows = [(int(i % 3), *map(float, r), 7.0, float(t)) for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "g int, a double, b double, c double, d double, k double, y double")


FEATURES = ["a", "b", "c", "d", "k"]


def spark_ml_fit(df, reg, alpha):
    vec = VectorAssembler(inputCols=FEATURES, outputCol="v").transform(df)
    m = LinearRegression(featuresCol="v", labelCol="y", regParam=reg, elasticNetParam=alpha, maxIter=2000, tol=1e-12)
    model = m.fit(vec)
    return model.intercept, model.coefficients.toArray()


@pytest.mark.parametrize("reg,alpha", [(0.3, 0.8), (0.05, 0.5), (1.0, 1.0)])
def test_elastic_net_matches_spark_ml(spark, reg, alpha):
    df = synthetic(spark)
    model = fit_elastic_net(df, FEATURES, "y", reg, alpha)
    b, w = spark_ml_fit(df, reg, alpha)
    # Spark ML uses sample standard deviations; the model here uses population ones.
    assert model.coefficients[4] == 0.0  # constant feature
    assert np.allclose(model.coefficients, w, rtol=5e-3, atol=5e-3)
    assert abs(model.intercept - b) < 5e-2


def test_constant_label_gives_mean_and_zero_weights(spark):
    df = synthetic(spark).withColumn("y", F.lit(4.0))
    model = fit_elastic_net(df, FEATURES, "y")
    assert model.intercept == pytest.approx(4.0) and not model.coefficients.any()


def test_unconverged_fit_is_an_error(spark):
    stats = moments(synthetic(spark), FEATURES, "y").first().asDict()
    with pytest.raises(RuntimeError, match="converge"):
        solve_elastic_net(stats, len(FEATURES), 0.3, 0.8, max_sweeps=1)


def test_group_fits_equal_separate_fits(spark):
    df = synthetic(spark)
    grouped = {(r["g"], r["term"]): r["coefficient"] for r in fit_elastic_net_by_group(df, ["g"], FEATURES, "y").collect()}
    for g in range(3):
        single = fit_elastic_net(df.where(F.col("g") == g), FEATURES, "y")
        for term, value in single.terms():
            assert grouped[(g, term)] == pytest.approx(value, abs=1e-9)


def test_path_shrinks_with_penalty(spark):
    fits = fit_elastic_net_path(synthetic(spark), FEATURES, "y", [0.01, 0.3, 3.0, 30.0])
    nonzero = [int(np.count_nonzero(m.coefficients)) for _, m in fits]
    assert nonzero == sorted(nonzero, reverse=True) and nonzero[-1] == 0


def test_one_step_on_one_row(spark):
    df = spark.createDataFrame([([0], 1.0, 2.0)], "slots array<int>, m double, y double")
    stats = gram_stats(df.withColumn("slots", F.array().cast("array<int>")), "slots", ["m"], "y", 0)
    w, trace = gradient_descent(stats, iterations=1)
    assert w.tolist() == [1.0] and trace[0].t == 1


def test_descent_matches_dense_recurrence(spark, sf001):
    mixed = P.mixed_features(spark, sf001).collect()
    x = np.array([r["features"] for r in mixed])
    y = np.array([r["label"] for r in mixed])
    w, steps = np.zeros(x.shape[1]), []
    for t in range(1, 21):
        new = w - 0.5 / np.sqrt(t) * (x.T @ (x @ w - y)) / len(y)
        done = np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1.0)
        steps.append((t, 0.5 / np.sqrt(t), np.mean((x @ new - y) ** 2), np.linalg.norm(new), np.linalg.norm(new - w)))
        w = new
        if done:
            break
    got = np.array([r["weight"] for r in P.gd_regression_weights(spark, sf001).orderBy("slot").collect()])
    assert np.allclose(got, w, rtol=1e-9, atol=1e-9 * np.abs(w).max())
    trace = P.gd_regression_trace(spark, sf001).orderBy("t").collect()
    assert np.allclose([tuple(r) for r in trace], steps, rtol=1e-7)
    preds = {(r["system_id"], r["instant"]): r["prediction"] for r in P.demand_one_hot_gd_job(spark, sf001).collect()}
    want = x @ w
    keys = [(r["system_id"], r["instant"]) for r in mixed]
    assert np.allclose([preds[k] for k in keys], want, rtol=1e-9, atol=1e-9 * np.abs(want).max())


def assert_minimiser(x, y, terms, reg, alpha):
    """The optimality conditions of the elastic net at intercept and weights ``terms``."""
    w = np.array([terms[f] for f in R.NUMERIC_FEATURES])
    sd, sd_y = x.std(axis=0), y.std()
    rest = y - terms["intercept"] - x @ w
    close = 1e-6 * (1 + sd_y)
    assert abs(rest.mean()) < close
    varies = sd > 1e-5 * np.sqrt((x**2).mean(axis=0))
    assert not w[~varies].any()
    if sd_y == 0:
        assert not w.any()
        return
    x, sd, w = x[:, varies], sd[varies], w[varies]
    pull = ((x - x.mean(axis=0)) / sd * rest[:, None]).mean(axis=0) - reg * (1 - alpha) / sd_y * sd * w
    assert np.allclose(pull[w != 0], reg * alpha * np.sign(w[w != 0]), rtol=0, atol=close)
    assert (np.abs(pull[w == 0]) <= reg * alpha + close).all()


@pytest.fixture(scope="module")
def demand(spark, sf001):
    """Current records by key: (system_id, features, cnt)."""
    rows = P.current(spark, sf001).select(*R.KEY, *R.NUMERIC_FEATURES, "cnt").collect()
    return {(r["system_id"], r["instant"]): (r["system_id"], [float(r[f]) for f in R.NUMERIC_FEATURES], float(r["cnt"])) for r in rows}


def test_demand_models_are_minimisers(spark, sf001, demand):
    systems, x, y = (np.array(c) for c in zip(*demand.values()))
    terms = {r["term"]: r["coefficient"] for r in P.elastic_net_coefficients(spark, sf001).collect()}
    assert_minimiser(x, y, terms, 0.3, 0.8)

    path = {}
    for r in P.elastic_net_path(spark, sf001).collect():
        path.setdefault(r["reg_param"], {})[r["term"]] = r["coefficient"]
    assert sorted(path) == sorted(P.PATH_REG_PARAMS)
    for reg, fitted in path.items():
        assert_minimiser(x, y, fitted, reg, 0.8)

    by_system = {}
    for r in P.per_system_elastic_net(spark, sf001).collect():
        by_system.setdefault((r["system_id"], r["n_records"]), {})[r["term"]] = r["coefficient"]
    assert sorted(by_system) == sorted(zip(*(c.tolist() for c in np.unique(systems, return_counts=True))))
    for (system, _), fitted in by_system.items():
        assert_minimiser(x[systems == system], y[systems == system], fitted, 0.3, 0.8)

    weights = np.array([terms[f] for f in R.NUMERIC_FEATURES])
    scored = P.demand_elastic_net_job(spark, sf001).collect()
    assert abs(len(scored) / len(demand) - 0.3) < 4 * np.sqrt(0.21 / len(demand))
    everything = P.elastic_net_score_all(spark, sf001).collect()
    assert len(everything) == len(demand)
    for r in scored + everything:
        _, features, cnt = demand[r["system_id"], r["instant"]]
        assert r["cnt"] == cnt and r["prediction"] == pytest.approx(terms["intercept"] + weights @ features, abs=1e-6)


def test_mixed_features_hold_each_value_in_its_slot(spark, sf001):
    records = {(r["system_id"], r["instant"]): r for r in P.current(spark, sf001).collect()}
    slots = [(f, v) for f in R.CATEGORICAL for v in sorted({str(r[f]) for r in records.values()})]
    mixed = P.mixed_features(spark, sf001).collect()
    assert len(mixed) == len(records)
    for m in mixed:
        r = records[m["system_id"], m["instant"]]
        want = [float(str(r[f]) == v) for f, v in slots] + [float(r[c]) for c in R.MEASURES]
        assert (m["features"], m["label"]) == (want, r["cnt"])


def test_predict_slots_sums_hot_weights(spark):
    df = spark.createDataFrame([([0, 2], 0.5)], "slots array<int>, m double")
    got = df.select(predict_slots(df, np.array([1.0, 10.0, 100.0, 4.0]), "slots", ["m"], 3)).first()[0]
    assert got == 1.0 + 100.0 + 2.0


def test_metrics_sides_cover_all_records(spark, sf001):
    r = P.demand_regression_metrics(spark, sf001).first()
    n = P.current(spark, sf001).count()
    assert r["n_train"] + r["n_test"] == n
    assert r["rmse"] >= r["mae"] >= 0


def test_backtest_equals_separate_fits(spark):
    df = synthetic(spark).withColumn("period", (F.col("g") * 10).cast("int")).cache()
    got = {r["period"]: r for r in backtest(df, "period", FEATURES, "y").collect()}
    assert set(got) == {10, 20}
    for period, r in got.items():
        earlier, now = df.where(F.col("period") < period), df.where(F.col("period") == period)
        scored = now.select("y", fit_elastic_net(earlier, FEATURES, "y").predict().alias("p")).toPandas()
        error = scored["y"] - scored["p"]
        assert (r["n_train"], r["n_test"]) == (earlier.count(), len(scored))
        want = (scored["y"].mean(), scored["p"].mean(), np.sqrt((error**2).mean()), error.abs().mean())
        assert (r["mean_label"], r["mean_prediction"], r["rmse"], r["mae"]) == pytest.approx(want)


def test_monthly_backtest_uses_all_earlier_months(spark, odd):
    rows = sorted(P.demand_monthly_backtest(spark, odd).collect(), key=lambda r: r["month"])
    assert all(r["rmse"] >= r["mae"] >= abs(r["mean_cnt"] - r["mean_prediction"]) - 1e-9 for r in rows)
    assert all(b["n_train"] == a["n_train"] + a["n_test"] for a, b in zip(rows, rows[1:]))


def test_many_models_are_solved_in_one_pass(spark):
    rows = [(g, *[float((i * (j + 3) + g) % 11) for j in range(len(FEATURES))], float(i % 7 + g)) for g in range(30) for i in range(40)]
    df = spark.createDataFrame(rows, f"g int, {', '.join(f'{f} double' for f in FEATURES)}, y double")
    sums = spark.createDataFrame(moments(df, FEATURES, "y", ["g"]).toPandas())
    models = solve_by_group(sums, ["g"], FEATURES)
    # Each row of sums is a model of its own, so rows need not be grouped again.
    assert "Exchange" not in models._jdf.queryExecution().executedPlan().toString()
    got = {(r["g"], r["term"]): r["coefficient"] for r in models.collect()}
    assert len(got) == 30 * (len(FEATURES) + 1)
    alone = fit_elastic_net(df.where("g = 17"), FEATURES, "y")
    assert all(got[17, term] == pytest.approx(value) for term, value in alone.terms())
