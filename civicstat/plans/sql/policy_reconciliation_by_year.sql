-- Per-year counts under the drop and bucket policies, side by side.
WITH s AS (
  SELECT line, string_split(line, ',') AS f,
         CASE WHEN regexp_matches(line, '^,+$') THEN 0
              ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS w
  FROM complaint_lines
), k AS (
  SELECT *, string_split(regexp_replace(f[10], '/+$', ''), '/') AS p,
         coalesce(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') = '' AS undated
  FROM s
), dropped AS (
  SELECT p[3] AS year, count(*)::BIGINT AS n FROM k
  WHERE w > 9 AND f[10] <> 'COMPLAINT DATE' AND len(p) >= 3 GROUP BY 1
), bucketed AS (
  SELECT CASE WHEN undated THEN 'Unknown' WHEN len(p) = 3 THEN p[3] ELSE 'Unknown' END AS year,
         count(*)::BIGINT AS n
  FROM k WHERE NOT starts_with(line, 'COMPLAINT ID') GROUP BY 1
)
SELECT coalesce(b.year, d.year) AS year, coalesce(d.n, 0)::BIGINT AS drop_count,
       coalesce(b.n, 0)::BIGINT AS bucket_count, (coalesce(b.n, 0) - coalesce(d.n, 0))::BIGINT AS difference
FROM bucketed b FULL OUTER JOIN dropped d ON b.year = d.year
