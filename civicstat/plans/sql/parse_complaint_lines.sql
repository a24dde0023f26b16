-- The positional complaint frame: one row per physical line.
WITH s AS (
  SELECT line_id, line, string_split(line, ',') AS f FROM complaint_lines
)
SELECT line_id, f[1] AS complaint_id, f[2] AS complaint_type, f[3] AS address, f[9] AS inspector,
       f[10] AS complaint_date, f[13] AS resolution, f[14] AS resolved_date,
       (CASE WHEN regexp_matches(line, '^,+$') THEN 0
             ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END)::INT AS width
FROM s
