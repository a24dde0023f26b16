-- Complaints per trimmed type, rows wide enough to hold the type field.
WITH s AS (
  SELECT string_split(line, ',') AS f,
         CASE WHEN regexp_matches(line, '^,+$') THEN 0
              ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS w
  FROM complaint_lines
)
SELECT regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS complaint_type,
       count(*)::BIGINT AS complaint_count
FROM s WHERE w > 1 AND f[2] <> 'COMPLAINT TYPE' GROUP BY 1
