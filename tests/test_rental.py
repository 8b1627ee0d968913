"""Rental line parsing, quarantine reasons and the current-record merge."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lathe.operators import rental as R
from lathe.operators.tables import UpsertTable, list_dirs
from lathe.plans import rental as P
from lathe.plans import rental_sql as SQL
from lathe.session import fresh_dir
from tests.conftest import as_multiset, duck

GOOD = "7,2025-01-01,1,0,1,6,0,3,1,2,0.25,0.2,0.8,0.1,2,5,7"
T0 = dt.datetime(2025, 1, 1, 8, 0)


def raw(spark, rows):
    return spark.createDataFrame(rows, R.RAW_SCHEMA)


def test_reasons_for_made_up_bad_lines(spark):
    # Made-up delivery lines covering each kind of dirt.
    lines = {
        GOOD: None,
        GOOD + "\r": None,
        GOOD + ",,": None,
        GOOD + ",7": None,
        "": "empty",
        "   \t": "empty",
        "\ufeffinstant,dteday,season,yr,mnth,hr,holiday,weekday,workingday,weathersit,temp,atemp,hum,windspeed,"
        "casual,registered,cnt": "header",
        " INSTANT ,x": "header",
        "#junk,with,commas": "field_count",
        "7,2025-01-01,1,0,1,6,0,3,1,2,0.25,0.2,0.8,0.1,2,5": "field_count",
        GOOD.replace(",", ";"): "field_count",
        GOOD.replace("0.25", " 0.25"): "bad_value",
        GOOD.replace("0.25", "NA"): "bad_value",
        GOOD.replace("0.25", ""): "bad_value",
        GOOD.replace(",6,", ",6.0,"): "bad_value",
        GOOD.replace("0.25", "-0.25"): "bad_value",
        GOOD.replace("2025-01-01", "2025-02-30"): "bad_value",
        GOOD.replace("2025-01-01", "2025-1-01"): "bad_value",
        GOOD.replace(",6,", ",99999999999,"): "bad_value",
        GOOD.replace(",6,", ",6\r,"): "bad_value",
        GOOD.replace(",6,", ",-6,"): None,
    }
    rows = [(1, None, T0, line) for line in lines]
    got = {r["line"]: r["reason"] for r in R.classify_lines(raw(spark, rows)).collect()}
    assert got == lines


def test_typed_values_and_repeats(spark):
    rows = [(1, 10, T0, GOOD), (1, 10, T0, GOOD), (2, None, T0, GOOD + ",9")]
    good = R.good_records(R.classify_lines(raw(spark, rows))).collect()
    assert len(good) == 3
    r = good[0]
    assert (r["instant"], r["dteday"], r["hr"], r["temp"], r["cnt"]) == (7, dt.date(2025, 1, 1), 6, 0.25, 7)


def test_good_and_rejected_partition_the_input(spark, odd):
    classified = R.classify_lines(P.raw_lines(spark, odd))
    n = P.raw_lines(spark, odd).count()
    assert R.good_records(classified).count() + R.rejected_lines(classified).count() == n


def test_latest_version_wins_with_line_tie_break(spark):
    later = T0 + dt.timedelta(hours=3)
    v1 = GOOD
    v2 = GOOD.replace(",2,5,7", ",3,5,8")
    v3 = GOOD.replace(",2,5,7", ",4,5,9")
    rows = [(1, 1, T0, v1), (1, 2, later, v2), (1, 3, later, v3), (2, None, T0, v1)]
    cur = R.current_records(raw(spark, rows)).orderBy("system_id").collect()
    assert [(r["system_id"], r["cnt"], r["station_id"]) for r in cur] == [(1, 9, 3), (2, 7, None)]


def test_current_records_do_not_depend_on_order_or_batches(spark):
    lines = [GOOD.replace(",2,5,7", f",{i},5,{i + 5}") for i in range(6)]
    rows = [(1, i, T0 + dt.timedelta(minutes=i % 3), line) for i, line in enumerate(lines)]
    expected = as_multiset(R.current_records(raw(spark, rows)).collect())
    shuffled = raw(spark, list(reversed(rows))).repartition(3)
    assert as_multiset(R.current_records(shuffled).collect()) == expected
    table = UpsertTable(spark, fresh_dir(spark, "merge-test"), R.latest_versions, compact_every=2)
    for i, chunk in enumerate((rows[:2], rows[2:4], rows[4:], rows[:3])):  # the last batch is a re-delivery
        table.upsert(R.good_records(R.classify_lines(raw(spark, chunk))), i)
    assert as_multiset(table.read().select(*R.RECORD_COLUMNS).collect()) == expected


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_replayed_and_folded_batches(spark, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        table = UpsertTable(spark, fresh_dir(spark, "replay-test"), R.latest_versions, compact_every=2)
        for i in range(8):
            batch = R.good_records(R.classify_lines(raw(spark, [(i % 3, 1, T0 + dt.timedelta(minutes=i), GOOD)])))
            table.upsert(batch, i)
            table.upsert(batch, i)  # a batch replayed after a stop
        got = {r["system_id"]: r["delivered_at"] for r in table.read().collect()}
        assert got == {s: T0 + dt.timedelta(minutes=m) for s, m in ((0, 6), (1, 7), (2, 5))}
        assert len(list_dirs(spark, f"{table.path}/base")) == 2 and len(list_dirs(spark, f"{table.path}/changes")) == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_mismatch_and_preview(spark):
    rows = [(1, None, T0, GOOD), (1, None, T0, GOOD.replace(",2,5,7", ",2,5,9").replace("7,", "8,", 1))]
    cur = R.current_records(raw(spark, rows))
    mism = R.count_mismatches(cur).collect()
    assert [(r["instant"], r["diff"]) for r in mism] == [(8, 2)]
    assert [r["instant"] for r in R.preview(cur, 1).collect()] == [7]


CASES = [
    (P.rental_parse_lines, SQL.PARSED_LINES_SQL),
    (P.rental_rejected_lines, SQL.REJECTED_LINES_SQL),
    (P.rental_current_hours, SQL.CURRENT_HOURS_SQL),
    (P.rental_count_mismatch, SQL.COUNT_MISMATCH_SQL),
    (P.rental_feed_gaps, SQL.FEED_GAPS_SQL),
    (P.rental_reject_summary, SQL.REJECT_SUMMARY_SQL),
    (P.rental_late_arrivals, SQL.LATE_ARRIVALS_SQL),
    (P.preview_rows, SQL.PREVIEW_ROWS_SQL),
    (P.distinct_category_values, SQL.DISTINCT_CATEGORY_VALUES_SQL),
    (P.category_dictionary, SQL.CATEGORY_DICTIONARY_SQL),
    (P.feature_dimensions, SQL.FEATURE_DIMENSIONS_SQL),
    (P.one_hot_encode, SQL.ONE_HOT_ENCODE_SQL),
    (P.assemble_rental_features, SQL.ASSEMBLE_RENTAL_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_duckdb_sql(spark, odd, job, sql):
    got = job(spark, odd).collect()
    want = duck(odd).execute(sql).fetchall()
    assert as_multiset(got) == as_multiset(want)


def test_one_hot_blocks_hold_exactly_one_slot_each(spark, sf001):
    df = P.one_hot_encode(spark, sf001)
    dims = P.feature_dimensions(spark, sf001).first()
    assert df.where(F.size("slots") != 8).count() == 0
    assert df.select(F.max("width")).first()[0] == dims["cat_len"]
    mixed = P.mixed_features(spark, sf001)
    bad = mixed.where(F.size("features") != dims["total_len"]).count()
    assert bad == 0
    ones = mixed.select(F.aggregate(F.slice("features", 1, dims["cat_len"]), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert ones.where(F.col("s") != 8.0).count() == 0


def test_reruns_into_one_target_add_nothing(spark, sf001):
    target = fresh_dir(spark, "rerun-test")
    runs = [as_multiset(P.rental_current_hours(spark, sf001, target).collect()) for _ in range(3)]
    assert runs[0] == runs[1] == runs[2] == as_multiset(P.current(spark, sf001).collect())
    assert len(list_dirs(spark, f"{target}/changes")) == 1


def test_replaced_input_leaves_no_stale_records(spark, tmp_path):
    path = str(tmp_path / "rental_hours.parquet")
    for rows in ([(1, 1, T0, GOOD), (2, 1, T0, GOOD)], [(3, 1, T0, GOOD)]):
        raw(spark, rows).write.mode("overwrite").parquet(path)
        got = P.rental_current_hours(spark, str(tmp_path)).collect()
        assert sorted(r["system_id"] for r in got) == [r[0] for r in rows]


def test_day_ahead_pairs_and_errors(spark, sf01):
    out = fresh_dir(spark, "day-ahead-test")
    got = {(r["system_id"], r["instant"]): r["cnt_day_before"] for r in P.forecast_day_ahead(spark, sf01, out, "2026-07-01").collect()}
    records = [r for r in P.current(spark, sf01).collect() if r["station_id"] is not None]
    total = {}
    for r in records:
        key = (r["system_id"], r["station_id"], r["hr"], r["dteday"] + dt.timedelta(days=1))
        total[key] = total.get(key, 0) + r["cnt"]
    late = [r for r in records if r["dteday"] >= dt.date(2026, 7, 1)]
    keys = {(r["system_id"], r["instant"]): (r["system_id"], r["station_id"], r["hr"], r["dteday"]) for r in late}
    assert got == {k: total[v] for k, v in keys.items() if v in total}
    assert spark.read.parquet(f"{out}/errors").count() == 2


def test_late_arrivals_on_made_up_deliveries(spark, tmp_path):
    # Made-up deliveries of one record (hour 06:00 on 2025-01-01) and a junk line.
    rows = [
        (1, None, dt.datetime(2025, 1, 1, 6, 30), GOOD),
        (1, None, dt.datetime(2025, 1, 2, 8, 0), GOOD),
        (2, None, T0, "#junk"),
    ]
    raw(spark, rows).write.parquet(str(tmp_path / "rental_hours.parquet"))
    got = {r["system_id"]: r for r in P.rental_late_arrivals(spark, str(tmp_path)).collect()}
    assert set(got) == {1}
    r = got[1]
    assert (r["n_deliveries"], r["n_late"], r["late_share"], r["max_delay_hours"]) == (2, 1, 0.5, 26.0)
