"""Frequency dictionaries, index application and distinct-count sketches."""

import pytest
from pyspark.sql import functions as F

from lathe.operators.dictionary import frequency_index, text_order_index, distinct_values
from lathe.plans import categories as P
from lathe.plans import categories_sql as SQL
from tests.conftest import as_multiset, duck


def test_frequency_ties_by_code_point_and_exact_values(spark):
    composed, decomposed = "\u00c9", "E\u0301"  # one letter written two ways
    rows = [("b",), ("a",), ("B",), (composed,), (decomposed,), ("a ",), ("b",), ("a",), (None,)]
    df = spark.createDataFrame(rows, "c1 string")
    got = {r["value"]: (r["n"], r["idx"]) for r in frequency_index(df, ["c1"]).collect()}
    assert got == {"a": (2, 0.0), "b": (2, 1.0), "B": (1, 2.0), decomposed: (1, 3.0), "a ": (1, 4.0), composed: (1, 5.0)}


def test_index_keeps_null_rows_with_null_index(spark):
    df = spark.createDataFrame([("x", "p", "n1"), (None, "p", "n2"), ("x", None, "n3"), ("y", "q", "n4")], "c1 string, c2 string, c3 string")
    out = {r["c3"]: (r["c1_idx"], r["c2_idx"]) for r in P.index_columns(df, ["c1", "c2"]).collect()}
    assert out == {"n1": (0.0, 0.0), "n2": (None, 0.0), "n3": (0.0, None), "n4": (1.0, 1.0)}


def test_text_order_puts_10_before_2(spark):
    df = spark.createDataFrame([(1,), (2,), (10,), (2,)], "hr int")
    got = {r["value"]: r["idx"] for r in text_order_index(distinct_values(df, ["hr"])).collect()}
    assert got == {"1": 0, "10": 1, "2": 2}


@pytest.mark.parametrize(
    "job,sql",
    [(P.frequency_dictionary, SQL.FREQUENCY_DICTIONARY_SQL), (P.index_categories_job, SQL.INDEX_CATEGORIES_SQL)],
    ids=["frequency_dictionary", "index_categories_job"],
)
def test_jobs_match_duckdb_sql(spark, odd, job, sql):
    assert as_multiset(job(spark, odd).collect()) == as_multiset(duck(odd).execute(sql).fetchall())


def test_one_stage_index_equals_first_column_of_two_stage(spark, odd):
    one = as_multiset(P.index_first_column(spark, odd).collect())
    two = as_multiset(P.index_categories_job(spark, odd).select("c1", "c2", "c3", "c1_idx").collect())
    assert one == two


def test_approx_cardinality_within_error(spark, odd):
    approx = {r["col"]: r["approx_distinct"] for r in P.approx_category_cardinality(spark, odd).collect()}
    exact = duck(odd).execute(
        "SELECT count(DISTINCT c1), count(DISTINCT c2), count(DISTINCT c3) FROM category_rows"
    ).fetchall()[0]
    for col, e in zip(["c1", "c2", "c3"], exact):
        assert abs(approx[col] - e) <= 0.05 * e + 1


def test_numbering_over_many_partitions(spark):
    from lathe.operators.dictionary import rank_within

    rows = sorted({("a" if i % 3 else "b", f"v{i % 97:03d}", i % 97 % 7) for i in range(600)})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "col string, value string, n int")
        got = rank_within(df, "col", [F.col("n").desc(), F.col("value").asc()], "idx").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = []
    for col in "ab":
        own = sorted((r for r in rows if r[0] == col), key=lambda r: (-r[2], r[1]))
        want += [(*r, i) for i, r in enumerate(own)]
    assert sorted(map(tuple, got)) == sorted(want)
