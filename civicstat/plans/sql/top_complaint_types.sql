-- The ten most frequent trimmed types, ties by type in binary order.
WITH s AS (
  SELECT string_split(line, ',') AS f,
         CASE WHEN regexp_matches(line, '^,+$') THEN 0
              ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS w
  FROM complaint_lines
), c AS (
  SELECT regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS complaint_type,
         count(*)::BIGINT AS complaint_count
  FROM s WHERE w > 1 AND f[2] <> 'COMPLAINT TYPE' GROUP BY 1
), r AS (
  SELECT row_number() OVER (ORDER BY complaint_count DESC, complaint_type COLLATE "C" ASC)::INT AS rank,
         complaint_type, complaint_count
  FROM c
)
SELECT rank, complaint_type, complaint_count FROM r WHERE rank <= 10
