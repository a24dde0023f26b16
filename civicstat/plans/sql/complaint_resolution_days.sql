-- Per physical line, whole days from complaint date to resolved date.
WITH s AS (
  SELECT line_id, line, string_split(line, ',') AS f FROM complaint_lines
), x AS (
  SELECT line_id, CASE WHEN line <> '' THEN f[1] END AS complaint_id,
         TRY_CAST(regexp_extract(f[10], '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 1) AS INT) AS cm,
         TRY_CAST(regexp_extract(f[10], '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 2) AS INT) AS cday,
         TRY_CAST(regexp_extract(f[10], '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 3) AS INT) AS cy,
         TRY_CAST(regexp_extract(f[14], '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 1) AS INT) AS rm,
         TRY_CAST(regexp_extract(f[14], '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 2) AS INT) AS rday,
         TRY_CAST(regexp_extract(f[14], '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 3) AS INT) AS ry
  FROM s
)
SELECT line_id, complaint_id,
       CASE WHEN cy > 0 AND ry > 0 THEN date_diff('day',
           CAST(make_date(cy, 1, 1) + to_months(cm - 1) + to_days(cday - 1) AS DATE),
           CAST(make_date(ry, 1, 1) + to_months(rm - 1) + to_days(rday - 1) AS DATE))::INT END AS resolution_days
FROM x
