"""DuckDB SQL stating the exact results of the category jobs over ``category_rows``."""

_DICT = """
dict AS (
  SELECT col, value, n, CAST(row_number() OVER (PARTITION BY col ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx
  FROM (SELECT 'c1' AS col, c1 AS value, count(*) AS n FROM category_rows WHERE c1 IS NOT NULL GROUP BY 2
        UNION ALL
        SELECT 'c2' AS col, c2 AS value, count(*) AS n FROM category_rows WHERE c2 IS NOT NULL GROUP BY 2))"""

FREQUENCY_DICTIONARY_SQL = "WITH" + _DICT + " SELECT col, value, n, idx FROM dict"

INDEX_CATEGORIES_SQL = (
    "WITH"
    + _DICT
    + """ SELECT r.c1, r.c2, r.c3, d1.idx AS c1_idx, d2.idx AS c2_idx
FROM category_rows r
LEFT JOIN dict d1 ON d1.col = 'c1' AND d1.value = r.c1
LEFT JOIN dict d2 ON d2.col = 'c2' AND d2.value = r.c2"""
)
