-- Resolved, Unresolved or Unknown (undated) per line.
WITH s AS (
  SELECT string_split(line, ',') AS f FROM complaint_lines
  WHERE NOT starts_with(line, 'COMPLAINT ID')
)
SELECT CASE WHEN coalesce(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') = '' THEN 'Unknown'
            WHEN coalesce(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') = '' THEN 'Unresolved'
            ELSE 'Resolved' END AS status,
       count(*)::BIGINT AS complaint_count
FROM s GROUP BY 1
