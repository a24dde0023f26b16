-- Complaints per untrimmed type, undated lines counted as 'Unknown'.
WITH s AS (
  SELECT string_split(line, ',') AS f FROM complaint_lines
  WHERE NOT starts_with(line, 'COMPLAINT ID')
)
SELECT CASE WHEN coalesce(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') = ''
            THEN 'Unknown' ELSE f[2] END AS complaint_type,
       count(*)::BIGINT AS complaint_count
FROM s GROUP BY 1
