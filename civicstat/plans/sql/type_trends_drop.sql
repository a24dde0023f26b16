-- Complaints per year text and untrimmed type, keyed 'year#type'.
WITH s AS (
  SELECT string_split(line, ',') AS f,
         CASE WHEN regexp_matches(line, '^,+$') THEN 0
              ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS w
  FROM complaint_lines
), d AS (
  SELECT f[2] AS complaint_type, string_split(regexp_replace(f[10], '/+$', ''), '/') AS p
  FROM s WHERE w > 9 AND f[10] <> 'COMPLAINT DATE'
)
SELECT p[3] AS year, complaint_type, p[3] || '#' || complaint_type AS trend_key,
       count(*)::BIGINT AS complaint_count
FROM d WHERE len(p) >= 3 GROUP BY p[3], complaint_type
