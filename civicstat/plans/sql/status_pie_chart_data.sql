-- Status counts (bad counts as 0) with each slice's share of the total.
WITH r AS (
  SELECT label, row_key,
         CASE WHEN regexp_matches(value, '^[+-]?[0-9]+$')
                   AND TRY_CAST(value AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(value AS BIGINT) ELSE 0 END AS n
  FROM metrics_snapshot WHERE kind = 'status' AND starts_with(row_key, 'status#')
), s AS (
  SELECT label AS status, arg_max(n, row_key)::BIGINT AS complaint_count FROM r GROUP BY label
)
SELECT status, complaint_count,
       CASE WHEN sum(complaint_count) OVER () = 0 THEN NULL
            ELSE complaint_count::DOUBLE / sum(complaint_count) OVER () END AS share
FROM s
