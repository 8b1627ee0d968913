"""Hourly rental lines: strict parsing, quarantine and the current-record merge.

A delivered line is a comma-separated record of 17 fields
``instant,dteday,season,yr,mnth,hr,holiday,weekday,workingday,weathersit,
temp,atemp,hum,windspeed,casual,registered,cnt``. Lines are validated with
anchored patterns (no lenient casts), so a bad line is set aside with a reason
instead of failing the job or turning into nulls.

The same record (``system_id``, ``instant``) may be delivered several times;
the current version is the one with the latest ``delivered_at`` and, on a tie,
the greatest line text. That rule is a max over a struct, which Spark runs as a
partial (map-side) aggregation, so one very hot key never lands whole in one
task, and the result does not depend on the order or batching of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lathe.functions.text import (
    matches,
    split_literal,
    strip_trailing,
    token,
)

# Raw delivery table: one row per received line.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("system_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Positional fields of a rental line and their types.
FIELDS = [
    ("instant", "bigint"),
    ("dteday", "date"),
    ("season", "int"),
    ("yr", "int"),
    ("mnth", "int"),
    ("hr", "int"),
    ("holiday", "int"),
    ("weekday", "int"),
    ("workingday", "int"),
    ("weathersit", "int"),
    ("temp", "double"),
    ("atemp", "double"),
    ("hum", "double"),
    ("windspeed", "double"),
    ("casual", "int"),
    ("registered", "int"),
    ("cnt", "int"),
]
N_FIELDS = len(FIELDS)
FIELD_NAMES = [name for name, _ in FIELDS]

# The eight category codes and the four weather measures, in feature order.
CATEGORICAL = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
MEASURES = ["temp", "atemp", "hum", "windspeed"]
NUMERIC_FEATURES = CATEGORICAL + MEASURES

RECORD_COLUMNS = ["system_id", "instant", "station_id", "delivered_at"] + FIELD_NAMES[1:]
KEY = ["system_id", "instant"]

# A good line (after trailing carriage returns and commas are removed): 17
# comma-separated fields with these shapes, then any further fields.
GOOD_LINE_RE = (
    r"(?s)^-?[0-9]+,[0-9]{4}-[0-9]{2}-[0-9]{2}(,-?[0-9]+){8}"
    r"(,[0-9]+(\.[0-9]+)?){4}(,-?[0-9]+){3}(,.*)?\z"
)


def classify_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line; keep all input rows and add ``reason`` and typed fields.

    ``reason`` is null for a good line, else the first that applies of
    ``empty`` (only white space), ``header`` (first field is ``instant`` after
    dropping a byte-order mark and spaces, any case), ``field_count`` (fewer
    than 17 fields) and ``bad_value``. Typed fields are only meaningful on good
    lines. The shape check is one anchored pattern over the whole line; the
    casts then only catch values out of range (an impossible date, an integer
    too large for its type).
    """
    line = F.col(line_col)
    cleaned = strip_trailing(strip_trailing(line, "\r"), ",")
    base = raw.select("*", cleaned.alias("_clean")).select("*", split_literal(F.col("_clean"), ",").alias("_tokens"))
    tokens = F.col("_tokens")
    typed = [token(tokens, i).try_cast(kind) for i, (_, kind) in enumerate(FIELDS)]
    all_cast = F.lit(True)
    for expr in typed:
        all_cast = all_cast & expr.isNotNull()
    ok = matches(F.col("_clean"), GOOD_LINE_RE) & all_cast
    first = F.trim(F.regexp_replace(token(tokens, 0), "^\ufeff", ""), F.lit(" "))
    reason = (
        F.when(matches(line, r"^\s*\z"), F.lit("empty"))
        .when(F.lower(first) == "instant", F.lit("header"))
        .when(F.size(tokens) < N_FIELDS, F.lit("field_count"))
        .when(~ok, F.lit("bad_value"))
    )
    # The parsed fields come out of a one-row generator: a later filter on
    # ``reason`` then stays above it instead of being pushed down with the
    # parse expressions copied into the filter once per reference.
    parsed = F.struct(*[e.alias(n) for e, n in zip(typed, FIELD_NAMES)], reason.alias("reason"))
    return base.select(*raw.columns, F.inline(F.array(parsed)))


def good_records(classified: DataFrame) -> DataFrame:
    """Typed records of the good lines, repeats kept, with the line text."""
    return classified.where(F.col("reason").isNull()).select(*RECORD_COLUMNS, "line")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The bad lines with their reason, as delivered."""
    return classified.where(F.col("reason").isNotNull()).select(
        "system_id", "station_id", "delivered_at", "line", "reason"
    )


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per (system_id, instant): the latest delivery, ties to the greatest line.

    ``records`` carries the typed columns plus ``line``. Implemented as a
    grouped max over a struct ordered (delivered_at, line, ...), so partial
    aggregation collapses repeats before the shuffle.
    """
    rest = [c for c in records.columns if c not in KEY and c not in ("delivered_at", "line")]
    version = F.struct("delivered_at", "line", *rest)
    latest = records.groupBy(*KEY).agg(F.max(version).alias("_v"))
    return latest.select(*KEY, "_v.*").select(*RECORD_COLUMNS, "line")


def newer_versions(records: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``records`` (one per key) that are new or outrank the stored version of their key."""
    rank = ("delivered_at", "line", "station_id")
    old = stored.select(*[F.col(c).alias(f"_{c}") for c in KEY], F.struct(*rank).alias("_rank"))
    same = F.col("system_id").eqNullSafe(F.col("_system_id")) & F.col("instant").eqNullSafe(F.col("_instant"))
    return records.join(old, same & (F.col("_rank") >= F.struct(*rank)), "left_anti")


def feed_gaps(current: DataFrame) -> DataFrame:
    """Runs of hours without a record between two recorded hours of a station.

    A station's hours are made distinct first, so a window holds one row per
    hour of its span, however many records there are.
    """
    hour = F.unix_date("dteday").cast("long") * 24 + F.col("hr")
    hours = current.where("station_id IS NOT NULL AND hr BETWEEN 0 AND 23")
    hours = hours.select("system_id", "station_id", hour.alias("hour")).distinct()
    following = F.lead("hour").over(Window.partitionBy("system_id", "station_id").orderBy("hour"))
    gaps = hours.withColumn("following", following).where("following > hour + 1")
    first, last = F.col("hour") + 1, F.col("following") - 1
    day = lambda h: F.date_from_unix_date(F.floor(h / 24).cast("int"))
    hr = lambda h: F.pmod(h, F.lit(24)).cast("int")
    return gaps.select(
        "system_id",
        "station_id",
        day(first).alias("from_day"),
        hr(first).alias("from_hr"),
        day(last).alias("to_day"),
        hr(last).alias("to_hr"),
        (last - first + 1).alias("missing_hours"),
    )


def current_records(raw: DataFrame) -> DataFrame:
    """Current typed record per (system_id, instant) from raw deliveries."""
    return latest_versions(good_records(classify_lines(raw))).select(*RECORD_COLUMNS)


def count_mismatches(current: DataFrame) -> DataFrame:
    """Current records whose cnt differs from casual + registered."""
    diff = F.col("cnt") - F.col("casual") - F.col("registered")
    return (
        current.select(*KEY, "casual", "registered", "cnt", diff.alias("diff"))
        .where(F.col("diff") != 0)
    )


def preview(current: DataFrame, n: int = 20) -> DataFrame:
    """The n records with the smallest (system_id, instant); a top-k, not a sort."""
    return current.select(*KEY, "dteday", "hr", "cnt").orderBy(*KEY).limit(n)
