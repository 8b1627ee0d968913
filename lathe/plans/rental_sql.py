"""DuckDB SQL stating exactly what the rental jobs return.

Each constant is a complete query over the input table ``rental_hours``; the
tests run it in DuckDB and compare with the Spark job. They restate the
parsing rules independently: split on commas after stripping trailing
carriage returns and commas, 17 fields, anchored number patterns, a valid
ISO date, and the latest delivery per (system_id, instant).
"""

_TOKENS = r"""
cleaned AS (
  SELECT system_id, station_id, delivered_at, line,
         regexp_replace(regexp_replace(line, '\r+$', ''), ',+$', '') AS c
  FROM rental_hours),
tok AS (
  SELECT *, CASE WHEN c = '' THEN [''] ELSE string_split(c, ',') END AS f FROM cleaned),
typed AS (
  SELECT system_id, station_id, delivered_at, line, f,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS instant,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[2] AS DATE) END AS dteday,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS season,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS yr,
    CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS mnth,
    CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS hr,
    CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS holiday,
    CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS weekday,
    CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS workingday,
    CASE WHEN regexp_full_match(f[10], '-?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS weathersit,
    CASE WHEN regexp_full_match(f[11], '[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[11] AS DOUBLE) END AS temp,
    CASE WHEN regexp_full_match(f[12], '[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[12] AS DOUBLE) END AS atemp,
    CASE WHEN regexp_full_match(f[13], '[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[13] AS DOUBLE) END AS hum,
    CASE WHEN regexp_full_match(f[14], '[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[14] AS DOUBLE) END AS windspeed,
    CASE WHEN regexp_full_match(f[15], '-?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END AS casual,
    CASE WHEN regexp_full_match(f[16], '-?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER) END AS registered,
    CASE WHEN regexp_full_match(f[17], '-?[0-9]+') THEN TRY_CAST(f[17] AS INTEGER) END AS cnt
  FROM tok),
classified AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(line, '\s*') THEN 'empty'
      WHEN lower(trim(regexp_replace(f[1], '^' || chr(65279), ''), ' ')) = 'instant' THEN 'header'
      WHEN len(f) < 17 THEN 'field_count'
      WHEN instant IS NULL OR dteday IS NULL OR season IS NULL OR yr IS NULL OR mnth IS NULL
        OR hr IS NULL OR holiday IS NULL OR weekday IS NULL OR workingday IS NULL
        OR weathersit IS NULL OR temp IS NULL OR atemp IS NULL OR hum IS NULL
        OR windspeed IS NULL OR casual IS NULL OR registered IS NULL OR cnt IS NULL THEN 'bad_value'
    END AS reason
  FROM typed)
"""

_RECORD = """system_id, instant, station_id, delivered_at, dteday, season, yr, mnth, hr, holiday,
  weekday, workingday, weathersit, temp, atemp, hum, windspeed, casual, registered, cnt"""

_CURRENT = (
    "WITH"
    + _TOKENS
    + """,
current AS (
  SELECT """
    + _RECORD
    + """ FROM classified WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY system_id, instant ORDER BY delivered_at DESC, line DESC, station_id DESC NULLS LAST) = 1)
"""
)

PARSED_LINES_SQL = "WITH" + _TOKENS + "SELECT " + _RECORD + " FROM classified WHERE reason IS NULL"

REJECTED_LINES_SQL = (
    "WITH" + _TOKENS + "SELECT system_id, station_id, delivered_at, line, reason FROM classified WHERE reason IS NOT NULL"
)

CURRENT_HOURS_SQL = _CURRENT + "SELECT * FROM current"

LATE_ARRIVALS_SQL = (
    "WITH"
    + _TOKENS
    + """, d AS (
  SELECT system_id, epoch(delivered_at) - (epoch(CAST(dteday AS TIMESTAMP)) + hr * 3600) AS delay
  FROM classified WHERE reason IS NULL)
SELECT system_id, count(*) AS n_deliveries, CAST(sum(CASE WHEN delay > 3600 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
  sum(CASE WHEN delay > 3600 THEN 1 ELSE 0 END) / count(*) AS late_share, max(delay) / 3600.0 AS max_delay_hours
FROM d GROUP BY system_id"""
)

REJECT_SUMMARY_SQL = (
    "WITH"
    + _TOKENS
    + """SELECT system_id, reason, count(*) AS n, min(delivered_at) AS first_delivered_at,
  max(delivered_at) AS last_delivered_at
FROM classified WHERE reason IS NOT NULL GROUP BY system_id, reason"""
)

COUNT_MISMATCH_SQL = (
    _CURRENT
    + """SELECT system_id, instant, casual, registered, cnt, cnt - casual - registered AS diff
FROM current WHERE cnt <> casual + registered"""
)

FEED_GAPS_SQL = (
    _CURRENT
    + """SELECT system_id, station_id,
  CAST(DATE '1970-01-01' + CAST((h + 1) // 24 AS INTEGER) AS DATE) AS from_day, CAST((h + 1) % 24 AS INTEGER) AS from_hr,
  CAST(DATE '1970-01-01' + CAST((following - 1) // 24 AS INTEGER) AS DATE) AS to_day, CAST((following - 1) % 24 AS INTEGER) AS to_hr,
  following - h - 1 AS missing_hours
FROM (
  SELECT *, lead(h) OVER (PARTITION BY system_id, station_id ORDER BY h) AS following
  FROM (
    SELECT DISTINCT system_id, station_id, date_diff('day', DATE '1970-01-01', dteday) * 24 + hr AS h
    FROM current WHERE station_id IS NOT NULL AND hr BETWEEN 0 AND 23
  )
)
WHERE following > h + 1"""
)

PREVIEW_ROWS_SQL = _CURRENT + "SELECT system_id, instant, dteday, hr, cnt FROM current ORDER BY system_id, instant LIMIT 20"

_CATEGORICAL = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]

DISTINCT_CATEGORY_VALUES_SQL = (
    _CURRENT
    + " UNION ".join(f"SELECT DISTINCT '{c}' AS field, CAST({c} AS VARCHAR) AS value FROM current" for c in _CATEGORICAL)
)

CATEGORY_DICTIONARY_SQL = (
    _CURRENT
    + ", vals AS ("
    + " UNION ".join(f"SELECT DISTINCT '{c}' AS field, CAST({c} AS VARCHAR) AS value FROM current" for c in _CATEGORICAL)
    + """)
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS BIGINT) AS idx FROM vals"""
)

FEATURE_DIMENSIONS_SQL = (
    _CURRENT
    + "SELECT CAST("
    + " + ".join(f"(SELECT count(DISTINCT {c}) FROM current)" for c in _CATEGORICAL)
    + " AS BIGINT) AS cat_len, CAST(4 AS BIGINT) AS num_len, CAST("
    + " + ".join(f"(SELECT count(DISTINCT {c}) FROM current)" for c in _CATEGORICAL)
    + " + 4 AS BIGINT) AS total_len"
)

_SLOTS = (
    ", vals AS ("
    + " UNION ".join(f"SELECT DISTINCT '{c}' AS field, CAST({c} AS VARCHAR) AS value FROM current" for c in _CATEGORICAL)
    + """),
dict AS (SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS idx FROM vals),
sizes AS (SELECT field, count(*) AS k FROM dict GROUP BY field),
ord AS (SELECT * FROM (VALUES """
    + ", ".join(f"('{c}', {i})" for i, c in enumerate(_CATEGORICAL))
    + """) AS o(field, pos)),
offs AS (SELECT o.field, o.pos, coalesce(sum(s.k) OVER (ORDER BY o.pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
         FROM ord o JOIN sizes s USING (field)),
width AS (SELECT CAST(sum(k) AS INTEGER) AS width FROM sizes),
hot AS (
  SELECT c.system_id, c.instant, offs.pos, CAST(offs.off + d.idx AS INTEGER) AS slot
  FROM current c
  CROSS JOIN offs
  JOIN dict d ON d.field = offs.field AND d.value = CASE offs.field """
    + " ".join(f"WHEN '{c}' THEN CAST(c.{c} AS VARCHAR)" for c in _CATEGORICAL)
    + """ END)
"""
)

ONE_HOT_ENCODE_SQL = (
    _CURRENT
    + _SLOTS
    + """SELECT system_id, instant, (SELECT width FROM width) AS width, list(slot ORDER BY slot) AS slots
FROM hot GROUP BY system_id, instant"""
)

ASSEMBLE_RENTAL_FEATURES_SQL = (
    _CURRENT
    + """SELECT system_id, instant, CAST(cnt AS DOUBLE) AS cnt,
  [CAST(season AS DOUBLE), yr, mnth, hr, holiday, weekday, workingday, weathersit, temp, atemp, hum, windspeed] AS features
FROM current"""
)
