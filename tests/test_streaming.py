"""Stream jobs: resume after a stop, idempotent replays, same result as batch."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lathe.operators import rental as R
from lathe.operators import ratings as RT
from lathe.operators.linear import fit_elastic_net
from lathe.operators.logistic import margin, predicted_class
from lathe.session import fresh_dir
from lathe.streaming import jobs as S
from tests.conftest import as_multiset

T0 = dt.datetime(2025, 3, 1, 0, 0)


def line(instant, cnt, hr=5):
    return f"{instant},2025-03-01,1,0,3,{hr},0,6,0,1,0.3,0.3,0.5,0.1,1,{cnt - 1},{cnt}"


def made_up_deliveries():
    # Made-up feed: good lines, a header, junk, a re-delivery, a correction and a late line.
    return [
        [(1, 10, T0, line(1, 5)), (1, 10, T0, "instant,dteday"), (2, None, T0, line(1, 7))],
        [(1, 10, T0 + dt.timedelta(hours=1), line(2, 9)), (1, 10, T0, line(1, 5)), (1, 11, T0, "#junk")],
        [(1, 10, T0 + dt.timedelta(days=3), line(1, 6)), (2, None, T0 + dt.timedelta(hours=2), line(3, 4, hr=2))],
        [(1, 12, T0 - dt.timedelta(days=20), line(9, 3)), (1, 10, T0 + dt.timedelta(hours=1), line(2, 9))],
    ]


def land(spark, path, batch):
    spark.createDataFrame(batch, R.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_rental_ingest_resumes_and_equals_batch_merge(spark):
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "stream-out")
    batches = made_up_deliveries()
    for b in batches[:2]:
        land(spark, landing, b)
    stream = S.file_stream(spark, landing, R.RAW_SCHEMA)
    S.start(stream, S.rental_ingest_handler(spark, out), f"{out}/checkpoint").awaitTermination()
    for b in batches[2:]:
        land(spark, landing, b)
    stream = S.file_stream(spark, landing, R.RAW_SCHEMA)
    S.start(stream, S.rental_ingest_handler(spark, out), f"{out}/checkpoint").awaitTermination()
    got = S.current_from_stream(spark, out)
    everything = spark.createDataFrame([r for b in batches for r in b], R.RAW_SCHEMA)
    assert as_multiset(got.collect()) == as_multiset(R.current_records(everything).collect())
    assert {r["instant"]: r["cnt"] for r in got.collect() if r["system_id"] == 1} == {1: 6, 2: 9, 9: 3}
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == 2


def test_replayed_batch_changes_nothing(spark):
    out = fresh_dir(spark, "replay")
    handler = S.rental_ingest_handler(spark, out)
    batch = spark.createDataFrame(made_up_deliveries()[0], R.RAW_SCHEMA)
    handler(batch, 0)
    first = as_multiset(S.rental_table(spark, out).read().collect())
    handler(batch, 0)
    assert as_multiset(S.rental_table(spark, out).read().collect()) == first
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def made_up_days():
    """Made-up feed of eight days, in order of delivery: new records, corrections and junk; two days span two batches."""
    r = random.Random(8)
    rows = []
    for minute in sorted(r.sample(range(8 * 1440), 150)):
        instant, n = r.randint(1, 60), r.randint(2, 400)
        text = f"{instant},2025-03-01,{r.randint(1, 4)},0,3,{n % 24},0,{n % 7},{n % 2},1,0.{n},0.3,0.5,0.1,1,{n - 1},{n}"
        rows.append((r.randint(1, 2), None, T0 + dt.timedelta(minutes=minute), text if minute % 9 else "#junk"))
    return [rows[:30], rows[30:90], rows[90:]]


def models_of(spark, out):
    got = {}
    for r in S.daily_models(spark, out).collect():
        got.setdefault((r["as_of"], r["n_records"]), {})[r["term"]] = r["coefficient"]
    return got


def test_daily_refits_equal_fits_on_the_records_of_each_day(spark):
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "refit")
    features, batches = ["hr", "weekday", "temp", "season"], made_up_days()
    handler = lambda: S.demand_refit_handler(spark, features, "cnt", 0.3, 0.8, out)
    for b in batches:  # each run resumes where the last one stopped
        land(spark, landing, b)
        S.start(S.file_stream(spark, landing, R.RAW_SCHEMA), handler(), f"{out}/checkpoint").awaitTermination()
    got = models_of(spark, out)
    lines = [x for b in batches for x in b]
    days = sorted({x[2].date() for x in lines if x[3] != "#junk"})
    assert sorted(day for day, _ in got) == days
    for day in days:
        current = R.current_records(spark.createDataFrame([x for x in lines if x[2].date() <= day], R.RAW_SCHEMA)).persist()
        want = dict(fit_elastic_net(current, features, "cnt").terms())
        assert got[day, current.count()] == pytest.approx(want, rel=1e-6, abs=1e-6)
        current.unpersist()
    assert spark.read.parquet(f"{out}/quarantine").count() == sum(x[3] == "#junk" for x in lines)
    # A batch repeated after a crash, and an old line that comes late.
    handler()(spark.createDataFrame(batches[2], R.RAW_SCHEMA), 2)
    assert models_of(spark, out) == got
    handler()(spark.createDataFrame([(3, None, T0, line(1, 5))], R.RAW_SCHEMA), 3)
    later = models_of(spark, out)
    assert {k: v for k, v in later.items() if k[0] < days[-1]} == {k: v for k, v in got.items() if k[0] < days[-1]}
    assert max(later)[1] == max(got)[1] + 1
    # A batch without a good line adds no model.
    handler()(spark.createDataFrame([(3, None, T0, "#junk")], R.RAW_SCHEMA), 4)
    assert models_of(spark, out) == later


def test_bankruptcy_stream_equals_batch_scores(spark):
    landing, out = fresh_dir(spark, "landing-r"), fresh_dir(spark, "scores-r")
    rows = [(i, ",".join("PAN"[(i + k) % 3] for k in range(6)) + ("," + ("NB" if i % 2 else "B"))) for i in range(40)]
    rows += [(100, "P,A"), (101, "")]
    schema = "line_no bigint, line string"
    for part in (rows[:15], rows[15:30], rows[30:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
    weights = np.array([0.5, -0.2, 0.1, 0.3, -0.4, 0.2])
    stream = S.file_stream(spark, landing, spark.createDataFrame([], schema).schema)
    S.start(stream, S.bankruptcy_score_handler(weights, out), f"{out}/checkpoint").awaitTermination()
    got = S.read_batches(spark, f"{out}/scores", S.BANKRUPTCY_SCHEMA)
    ex = RT.encode(spark.createDataFrame(rows, schema))
    want = ex.select("line_no", F.col("label"), predicted_class(margin(RT.FEATURES, weights)).alias("p"))
    assert sorted((r["line_no"], r["real_result"], r["predict_result"]) for r in got.collect()) == sorted(
        (r["line_no"], r["label"], r["p"]) for r in want.collect()
    )
    assert S.read_batches(spark, f"{out}/quarantine", RT.rejected(spark.createDataFrame([], schema)).schema).count() == 2


def test_compaction_keeps_the_same_table(spark):
    out = fresh_dir(spark, "compact")
    table = S.UpsertTable(spark, f"{out}/t", R.latest_versions, compact_every=2)
    batches = made_up_deliveries()
    for i, b in enumerate(batches):
        good = R.good_records(R.classify_lines(spark.createDataFrame(b, R.RAW_SCHEMA)))
        table.upsert(good, i)
    assert list(table._complete("base")) == [1, 3]
    everything = spark.createDataFrame([r for b in batches for r in b], R.RAW_SCHEMA)
    want = as_multiset(R.current_records(everything).collect())
    assert as_multiset(table.read().select(*R.RECORD_COLUMNS).collect()) == want
    good = R.good_records(R.classify_lines(spark.createDataFrame(batches[0], R.RAW_SCHEMA)))
    table.upsert(good, 4)  # an old delivery arriving again after compaction
    assert as_multiset(table.read().select(*R.RECORD_COLUMNS).collect()) == want
