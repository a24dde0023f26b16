-- Every type label with its count (bad counts as 0); the greatest row key wins per label.
WITH r AS (
  SELECT label, row_key,
         CASE WHEN regexp_matches(value, '^[+-]?[0-9]+$')
                   AND TRY_CAST(value AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(value AS BIGINT) ELSE 0 END AS n
  FROM metrics_snapshot WHERE kind = 'type' AND starts_with(row_key, 'type#')
)
SELECT label AS complaint_type, arg_max(n, row_key)::BIGINT AS complaint_count
FROM r GROUP BY label
