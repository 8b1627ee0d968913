"""DuckDB SQL stating the exact results of point parsing over ``point_lines``."""

_NUM = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"

POINT_INGEST_SQL = f"""
WITH t AS (SELECT line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM point_lines),
v AS (SELECT line_no, f, TRY_CAST(f[1] AS DOUBLE) AS x, TRY_CAST(f[2] AS DOUBLE) AS y, TRY_CAST(f[3] AS DOUBLE) AS z
      FROM t WHERE len(f) = 3)
SELECT line_no, x, y, z FROM v
WHERE regexp_full_match(f[1], {_NUM}) AND regexp_full_match(f[2], {_NUM}) AND regexp_full_match(f[3], {_NUM})
  AND isfinite(x) AND isfinite(y) AND isfinite(z)
"""
