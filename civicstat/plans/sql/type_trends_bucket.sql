-- Complaints per 'year#type' key; undated lines under the bare key 'Unknown'.
WITH s AS (
  SELECT string_split(line, ',') AS f FROM complaint_lines
  WHERE NOT starts_with(line, 'COMPLAINT ID')
), k AS (
  SELECT coalesce(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') = '' AS undated,
         string_split(regexp_replace(f[10], '/+$', ''), '/') AS p, f[2] AS t
  FROM s
), y AS (
  SELECT CASE WHEN undated THEN NULL WHEN len(p) = 3 THEN p[3] ELSE 'Unknown' END AS year,
         CASE WHEN undated THEN NULL ELSE t END AS complaint_type
  FROM k
)
, keyed AS (
  SELECT CASE WHEN year IS NULL THEN 'Unknown' ELSE year || '#' || complaint_type END AS trend_key, length(year) AS cut FROM y
)
SELECT trend_key, left(trend_key, min(cut)) AS year, substr(trend_key, min(cut) + 2) AS complaint_type, count(*)::BIGINT AS complaint_count
FROM keyed GROUP BY trend_key
