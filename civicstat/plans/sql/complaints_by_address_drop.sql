-- Complaints per trimmed address text.
WITH s AS (
  SELECT string_split(line, ',') AS f,
         CASE WHEN regexp_matches(line, '^,+$') THEN 0
              ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS w
  FROM complaint_lines
)
SELECT regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS address,
       count(*)::BIGINT AS complaint_count
FROM s WHERE w > 2 AND f[3] <> 'ADDRESS' GROUP BY 1
