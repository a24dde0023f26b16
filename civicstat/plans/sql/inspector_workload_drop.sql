-- Complaints per 'Inspector ' + untrimmed id; empty ids skipped.
WITH s AS (
  SELECT string_split(line, ',') AS f,
         CASE WHEN regexp_matches(line, '^,+$') THEN 0
              ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS w
  FROM complaint_lines
)
SELECT 'Inspector ' || f[9] AS inspector, count(*)::BIGINT AS complaint_count
FROM s WHERE w > 8 AND f[9] <> 'INSPECTOR' AND f[9] <> '' GROUP BY 1
