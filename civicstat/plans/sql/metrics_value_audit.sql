-- Store rows whose value is not a plain 32-bit integer, with the reason.
WITH a AS (
  SELECT row_key, kind, value,
         CASE WHEN value IS NULL THEN 'null'
              WHEN value = '' THEN 'empty'
              WHEN regexp_matches(value, '^[+-]?[0-9]+$')
                   AND coalesce(TRY_CAST(value AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) THEN NULL
              WHEN regexp_matches(value, '^[+-]?[0-9]+$') THEN 'out_of_range'
              ELSE 'not_integer' END AS reason
  FROM metrics_snapshot
)
SELECT * FROM a WHERE reason IS NOT NULL
