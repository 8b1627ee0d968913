"""Rating encoding, keyed split and the no-intercept logistic model."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from lathe.operators import ratings as RT
from lathe.operators.logistic import fit_logistic, margin, predicted_class, probability
from lathe.operators.split import keyed_split
from lathe.plans import ratings as P
from lathe.plans import ratings_sql as SQL
from lathe.session import fresh_dir
from tests.conftest import as_multiset, duck


def test_ordinal_codes_ignore_case_but_not_spaces(spark):
    codes = ["p", "nb", "x", "", None, " P", "A", "N", "B", "NB\r", "Pos"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(RT.ordinal_encode(F.col("c"))).collect()]
    assert got == [3.0, 1.0, 0.0, 0.0, 0.0, 0.0, 2.0, 1.0, 0.0, 0.0, 0.0]


def test_encode_keeps_good_lines_and_rejects_short_ones(spark):
    rows = [(1, "P,A,N,P,A,N,NB"), (2, "p,a,n,p,a,n,b,extra"), (3, "P,A,N,P,A,N,,"), (4, ""), (5, "P,A,N,P,A,NB")]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    enc = {r["line_no"]: r for r in RT.encode(df).collect()}
    assert sorted(enc) == [1, 2]
    assert enc[1]["industry_risk"] == 3.0 and enc[1]["label"] == 1.0
    assert enc[2]["operating_risk"] == 1.0 and enc[2]["label"] == 0.0
    assert sorted(r["line_no"] for r in RT.rejected(df).collect()) == [3, 4, 5]


def test_split_depends_only_on_seed_and_key(spark, sf01):
    ex = RT.encode(P.raw_lines(spark, sf01))
    a = {r["line_no"]: r["side"] for r in keyed_split(ex, ["line_no"], 11).collect()}
    b = {r["line_no"]: r["side"] for r in keyed_split(ex.repartition(7).orderBy(F.rand(3)), ["line_no"], 11).collect()}
    assert a == b
    n = len(a)
    share = sum(v == "train" for v in a.values()) / n
    assert abs(share - 0.7) <= 3 * (0.21 / n) ** 0.5
    c = {r["line_no"]: r["side"] for r in keyed_split(ex, ["line_no"], 12).collect()}
    assert c != a


def _loglik_gradient(x, y, w):
    p = 1 / (1 + np.exp(-(x @ w)))
    return x.T @ (y - p)


def test_logistic_weights_are_the_maximiser(spark, sf01):
    ex = RT.encode(P.raw_lines(spark, sf01))
    w = fit_logistic(ex, RT.FEATURES, "label")
    rows = ex.collect()
    x = np.array([[r[f] for f in RT.FEATURES] for r in rows])
    y = np.array([r["label"] for r in rows])
    assert np.max(np.abs(_loglik_gradient(x, y, w))) < 1e-6 * len(rows)
    # Spark ML on the uncompressed rows reaches the same weights.
    vec = VectorAssembler(inputCols=RT.FEATURES, outputCol="v").transform(ex)
    ml = LogisticRegression(featuresCol="v", labelCol="label", fitIntercept=False, regParam=0.0, tol=1e-10, maxIter=500)
    assert np.allclose(ml.fit(vec).coefficients.toArray(), w, rtol=1e-4, atol=1e-5)


def test_zero_vector_scores_half_and_class_zero(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "a double, b double")
    m = margin(["a", "b"], np.array([1.5, -2.0]))
    r = df.select(probability(m).alias("p"), predicted_class(m).alias("c")).first()
    assert r["p"] == 0.5 and r["c"] == 0.0


def test_bankruptcy_job_fits_on_train_side_only(spark, sf01):
    job = P.bankruptcy_logistic_job(spark, sf01)
    ex = RT.encode(P.raw_lines(spark, sf01))
    sided = keyed_split(ex, ["line_no"], 11)
    w = fit_logistic(sided.where("side = 'train'"), RT.FEATURES, "label")
    want = {r["line_no"]: r["p"] for r in sided.select("line_no", predicted_class(margin(RT.FEATURES, w)).alias("p")).collect()}
    got = {r["line_no"]: r["predict_result"] for r in job.collect()}
    assert got == want
    counts = P.bankruptcy_confusion_counts(spark, sf01).collect()
    assert sum(r["n"] for r in counts) == ex.count()


CASES = [
    (P.split_fields, SQL.SPLIT_FIELDS_SQL),
    (P.rating_ingest, SQL.RATING_INGEST_SQL),
    (P.rating_value_counts, SQL.RATING_VALUE_COUNTS_SQL),
    (P.keyed_split_sides, SQL.KEYED_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_duckdb_sql(spark, odd, job, sql):
    assert as_multiset(job(spark, odd).collect()) == as_multiset(duck(odd).execute(sql).fetchall())


def test_holdout_metrics_score_the_test_side(spark, sf01):
    job = P.bankruptcy_logistic_job(spark, sf01).where("side = 'test'").collect()
    m = P.bankruptcy_holdout_metrics(spark, sf01).first()
    assert m["n"] == len(job)
    assert m["accuracy"] == sum(r["real_result"] == r["predict_result"] for r in job) / len(job)
    assert 0.0 <= m["weighted_f1"] <= 1.0


def test_held_out_rows_are_written(spark, sf01):
    out = fresh_dir(spark, "held-out-test")
    job = P.predict_bankruptcy(spark, sf01, out).where("side = 'test'").select("line_no", "real_result", "predict_result")
    assert as_multiset(spark.read.parquet(f"{out}/held-out").collect()) == as_multiset(job.drop("line_no").collect())
    assert as_multiset(P.bankruptcy_holdout_predictions(spark, sf01).collect()) == as_multiset(job.collect())


def test_separable_classes_raise(spark):
    df = spark.createDataFrame([(1.0, 1.0), (-1.0, 0.0)], "x double, y double")
    with pytest.raises(ValueError):
        fit_logistic(df, ["x"], "y")
