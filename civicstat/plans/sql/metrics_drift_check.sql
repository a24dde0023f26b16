-- Stored values against counts recomputed from the lines under the 'Unknown' rules.
WITH s AS (
  SELECT string_split(line, ',') AS f FROM complaint_lines
  WHERE NOT starts_with(line, 'COMPLAINT ID')
), k AS (
  SELECT f[2] AS t,
         coalesce(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') = '' AS undated,
         coalesce(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') = '' AS open,
         string_split(regexp_replace(f[10], '/+$', ''), '/') AS p
  FROM s
), y AS (
  SELECT undated, t, open, CASE WHEN undated THEN 'Unknown' WHEN len(p) = 3 THEN p[3] ELSE 'Unknown' END AS year
  FROM k
), keys AS (
  SELECT 'year#' || year AS row_key FROM y
  UNION ALL SELECT 'type#' || CASE WHEN undated THEN 'Unknown' ELSE t END FROM y
  UNION ALL SELECT 'status#' || CASE WHEN undated THEN 'Unknown' WHEN open THEN 'Unresolved' ELSE 'Resolved' END FROM y
  UNION ALL SELECT 'trend#' || CASE WHEN undated THEN 'Unknown' ELSE year || '#' || t END FROM y
), computed AS (
  SELECT row_key, count(*)::BIGINT AS computed_count FROM keys GROUP BY row_key
)
SELECT coalesce(m.row_key, c.row_key) AS row_key, m.value AS stored_value, c.computed_count,
       CASE WHEN c.computed_count IS NULL THEN 'not_computed'
            WHEN m.row_key IS NULL THEN 'not_stored'
            WHEN m.value = CAST(c.computed_count AS VARCHAR) THEN 'match'
            ELSE 'differs' END AS state
FROM metrics_snapshot m FULL OUTER JOIN computed c ON m.row_key = c.row_key
