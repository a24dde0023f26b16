-- Complaints per (year, status) under the 'Unknown' rules of the store.
WITH s AS (
  SELECT string_split(line, ',') AS f FROM complaint_lines
  WHERE NOT starts_with(line, 'COMPLAINT ID')
), k AS (
  SELECT coalesce(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') = '' AS undated,
         coalesce(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') = '' AS open,
         string_split(regexp_replace(f[10], '/+$', ''), '/') AS p
  FROM s
)
SELECT CASE WHEN undated THEN 'Unknown' WHEN len(p) = 3 THEN p[3] ELSE 'Unknown' END AS year,
       CASE WHEN undated THEN 'Unknown' WHEN open THEN 'Unresolved' ELSE 'Resolved' END AS status,
       count(*)::BIGINT AS complaint_count
FROM k GROUP BY 1, 2
