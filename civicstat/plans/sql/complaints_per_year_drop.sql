-- Complaints per year text, rows without a usable date discarded.
WITH s AS (
  SELECT string_split(line, ',') AS f,
         CASE WHEN regexp_matches(line, '^,+$') THEN 0
              ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS w
  FROM complaint_lines
), d AS (
  SELECT string_split(regexp_replace(f[10], '/+$', ''), '/') AS p
  FROM s WHERE w > 9 AND f[10] <> 'COMPLAINT DATE'
)
SELECT p[3] AS year, count(*)::BIGINT AS complaint_count
FROM d WHERE len(p) >= 3 GROUP BY 1
