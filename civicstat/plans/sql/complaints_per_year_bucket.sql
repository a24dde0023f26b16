-- Complaints per year text, undated or malformed lines counted as 'Unknown'.
WITH s AS (
  SELECT string_split(line, ',') AS f FROM complaint_lines
  WHERE NOT starts_with(line, 'COMPLAINT ID')
), k AS (
  SELECT coalesce(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') = '' AS undated,
         string_split(regexp_replace(f[10], '/+$', ''), '/') AS p
  FROM s
)
SELECT CASE WHEN undated THEN 'Unknown' WHEN len(p) = 3 THEN p[3] ELSE 'Unknown' END AS year,
       count(*)::BIGINT AS complaint_count
FROM k GROUP BY 1
