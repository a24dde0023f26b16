-- Mean days from complaint to resolved date over rows where both dates parse; no row if none.
WITH s AS (
  SELECT string_split(line, ',') AS f,
         CASE WHEN regexp_matches(line, '^,+$') THEN 0
              ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS w
  FROM complaint_lines
), r AS (
  SELECT f[10] AS cd, f[14] AS rd FROM s
  WHERE w > 13 AND f[10] <> 'COMPLAINT DATE'
    AND regexp_replace(f[14], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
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
SELECT avg(days)::DOUBLE AS avg_days FROM dd HAVING count(*) > 0
