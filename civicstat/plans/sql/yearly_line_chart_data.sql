-- Complaints per integer year taken from the row key; bad years or counts skip the row.
WITH r AS (
  SELECT row_key, substr(row_key, strpos(row_key, '#') + 1) AS y, value
  FROM metrics_snapshot WHERE kind = 'year' AND starts_with(row_key, 'year#')
), v AS (
  SELECT row_key, CAST(y AS INT) AS year, CAST(value AS BIGINT) AS n FROM r
  WHERE regexp_matches(y, '^[+-]?[0-9]+$') AND TRY_CAST(y AS HUGEINT) BETWEEN -2147483648 AND 2147483647
    AND regexp_matches(value, '^[+-]?[0-9]+$') AND TRY_CAST(value AS HUGEINT) BETWEEN -2147483648 AND 2147483647
)
SELECT year, arg_max(n, row_key)::BIGINT AS complaint_count FROM v GROUP BY year
