"""DuckDB SQL stating the exact results of the rating jobs over ``rating_lines``."""

_TOKENS = """
tok AS (
  SELECT line_no, line,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS t
  FROM rating_lines)"""

_CODE = "CASE upper({x}) WHEN 'P' THEN 3.0 WHEN 'A' THEN 2.0 WHEN 'N' THEN 1.0 WHEN 'NB' THEN 1.0 ELSE 0.0 END"

_NAMES = ["industry_risk", "management_risk", "financial_flexibility", "credibility", "competitiveness", "operating_risk"]

SPLIT_FIELDS_SQL = "WITH" + _TOKENS + " SELECT line_no, t AS tokens, CAST(len(t) AS INTEGER) AS n_tokens FROM tok"

RATING_INGEST_SQL = (
    "WITH"
    + _TOKENS
    + " SELECT line_no, "
    + ", ".join(f"CAST({_CODE.format(x=f't[{i + 1}]')} AS DOUBLE) AS {n}" for i, n in enumerate(_NAMES))
    + f", CAST({_CODE.format(x='t[7]')} AS DOUBLE) AS label FROM tok WHERE len(t) >= 7"
)

RATING_VALUE_COUNTS_SQL = (
    "WITH"
    + _TOKENS
    + ", good AS (SELECT * FROM tok WHERE len(t) >= 7) "
    + " UNION ALL ".join(
        f"SELECT '{n}' AS field, t[{i + 1}] AS value, count(*) AS n FROM good GROUP BY 2"
        for i, n in enumerate(_NAMES + ["outcome"])
    )
)

KEYED_SPLIT_SQL = (
    "WITH"
    + _TOKENS
    + """ SELECT line_no,
  CASE WHEN CAST(('0x' || substr(md5('11:' || CAST(line_no AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7
       THEN 'train' ELSE 'test' END AS side
FROM tok WHERE len(t) >= 7"""
)
