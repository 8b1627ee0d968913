"""DuckDB SQL stating the exact results of the credit jobs over ``credit_rows``."""

_TYPED = [
    "creditability", "balance", "duration", "history", "purpose", "amount", "savings", "employment",
    "inst_percent", "sex_married", "guarantors", "residence_duration", "assets", "age", "conc_credit",
    "apartment", "credits", "occupation", "dependents", "has_phone", "foreign_worker",
]

_OK = " AND ".join(f"coalesce(regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+([.][0-9]+)?'), false)" for c in _TYPED)

_GOOD = (
    "good AS (SELECT "
    + ", ".join(f"CAST(trim({c}, ' ') AS DOUBLE) AS {c}" for c in _TYPED)
    + f", application_ref FROM credit_rows WHERE {_OK})"
)

CREDIT_INGEST_SQL = "WITH " + _GOOD + " SELECT * FROM good"

CREDIT_REJECTED_ROWS_SQL = (
    "SELECT application_ref, CASE "
    + " ".join(
        f"WHEN NOT coalesce(regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+([.][0-9]+)?'), false) THEN '{c}'"
        for c in _TYPED
    )
    + " END AS bad_column, CASE "
    + " ".join(
        f"WHEN NOT coalesce(regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+([.][0-9]+)?'), false) THEN {c}"
        for c in _TYPED
    )
    + f" END AS bad_value FROM credit_rows WHERE NOT ({_OK})"
)

_ONE_BASED = {
    "balance", "savings", "employment", "sex_married", "guarantors", "residence_duration", "assets",
    "conc_credit", "apartment", "credits", "occupation", "dependents", "has_phone", "foreign_worker",
}

REBASE_CODES_SQL = (
    "WITH "
    + _GOOD
    + " SELECT "
    + ", ".join(f"{c} - 1 AS {c}" if c in _ONE_BASED else c for c in _TYPED)
    + ", application_ref FROM good"
)

ASSEMBLE_CREDIT_FEATURES_SQL = (
    "WITH " + _GOOD + " SELECT application_ref, creditability, [" + ", ".join(_TYPED[1:]) + "] AS features FROM good"
)

LABEL_INDEX_SQL = (
    "WITH "
    + _GOOD
    + """, c AS (SELECT creditability, count(*) AS n FROM good GROUP BY 1)
SELECT creditability, n, CAST(row_number() OVER (ORDER BY n DESC, creditability) - 1 AS DOUBLE) AS label FROM c"""
)

MAJORITY_CLASS_BASELINE_SQL = (
    "WITH "
    + _GOOD
    + """, c AS (SELECT creditability AS v, count(*) AS k FROM good GROUP BY 1),
t AS (SELECT sum(k) AS n FROM c),
m AS (SELECT v, k FROM c ORDER BY k DESC, v LIMIT 1)
SELECT m.v AS majority_value, CAST(t.n AS BIGINT) AS n, m.k / t.n AS accuracy,
       (m.k / t.n) * 2.0 * m.k / (m.k + t.n) AS weighted_f1
FROM m, t"""
)

WEIGHTED_F1_SQL = (
    "WITH "
    + _GOOD
    + """, p AS (SELECT creditability AS label, CASE WHEN balance >= 3 THEN 1.0 ELSE 0.0 END AS pred FROM good),
cls AS (SELECT label AS c, count(*) AS n_c, sum(CASE WHEN pred = label THEN 1 ELSE 0 END) AS tp FROM p GROUP BY 1),
pc AS (SELECT pred AS c, count(*) AS p_c FROM p GROUP BY 1),
tot AS (SELECT count(*) AS n, sum(CASE WHEN pred = label THEN 1 ELSE 0 END) AS hits FROM p)
SELECT CAST(tot.n AS BIGINT) AS n, tot.hits / tot.n AS accuracy,
       sum((cls.n_c / tot.n) * 2.0 * cls.tp / (cls.n_c + coalesce(pc.p_c, 0))) AS weighted_f1
FROM cls LEFT JOIN pc USING (c), tot GROUP BY tot.n, tot.hits"""
)
