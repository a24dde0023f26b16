-- Resolved versus unresolved, rows wide enough to hold the resolution field.
WITH s AS (
  SELECT string_split(line, ',') AS f,
         CASE WHEN regexp_matches(line, '^,+$') THEN 0
              ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS w
  FROM complaint_lines
)
SELECT CASE WHEN coalesce(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') = ''
            THEN 'Unresolved' ELSE 'Resolved' END AS status,
       count(*)::BIGINT AS complaint_count
FROM s WHERE w > 12 AND f[13] <> 'RESOLUTION' GROUP BY 1
