-- Mean days over dated lines where both dates parse; 0.0 when none do.
WITH s AS (
  SELECT string_split(line, ',') AS f FROM complaint_lines
  WHERE NOT starts_with(line, 'COMPLAINT ID')
), r AS (
  SELECT f[10] AS cd, f[14] AS rd FROM s
  WHERE coalesce(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') <> ''
    AND f[14] IS NOT NULL
), x AS (
  SELECT TRY_CAST(regexp_extract(cd, '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 1) AS INT) AS cm,
         TRY_CAST(regexp_extract(cd, '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 2) AS INT) AS cday,
         TRY_CAST(regexp_extract(cd, '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 3) AS INT) AS cy,
         TRY_CAST(regexp_extract(rd, '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 1) AS INT) AS rm,
         TRY_CAST(regexp_extract(rd, '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 2) AS INT) AS rday,
         TRY_CAST(regexp_extract(rd, '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 3) AS INT) AS ry
  FROM r
), dd AS (
  SELECT date_diff('day',
           CAST(make_date(cy, 1, 1) + to_months(cm - 1) + to_days(cday - 1) AS DATE),
           CAST(make_date(ry, 1, 1) + to_months(rm - 1) + to_days(rday - 1) AS DATE)) AS days
  FROM x WHERE cy > 0 AND ry > 0
)
SELECT coalesce(avg(days), 0.0)::DOUBLE AS avg_days FROM dd
