-- Counts per (type, year) from trend labels split at the first '#', with the stacked height.
WITH r AS (
  SELECT row_key, value, strpos(label, '#') AS p, label
  FROM metrics_snapshot WHERE kind = 'trend' AND starts_with(row_key, 'trend#')
), s AS (
  SELECT row_key, substr(label, 1, p - 1) AS y, substr(label, p + 1) AS complaint_type, value FROM r WHERE p > 0
), v AS (
  SELECT row_key, complaint_type, CAST(y AS INT) AS year, CAST(value AS BIGINT) AS n FROM s
  WHERE regexp_matches(y, '^[+-]?[0-9]+$') AND TRY_CAST(y AS HUGEINT) BETWEEN -2147483648 AND 2147483647
    AND regexp_matches(value, '^[+-]?[0-9]+$') AND TRY_CAST(value AS HUGEINT) BETWEEN -2147483648 AND 2147483647
), c AS (
  SELECT complaint_type, year, arg_max(n, row_key)::BIGINT AS complaint_count FROM v GROUP BY 1, 2
)
SELECT complaint_type, year, complaint_count,
       sum(complaint_count) OVER (PARTITION BY year ORDER BY complaint_type COLLATE "C"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS stack_top
FROM c
