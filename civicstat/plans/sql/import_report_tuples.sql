-- Every report tuple line that parses by its loader's rule, as key and value text.
WITH t AS (
  SELECT tuple_id, kind, replace(replace(line, '(', ''), ')', '') AS b FROM report_tuples
), p AS (
  SELECT tuple_id, kind, b, strpos(b, ',') AS c,
         CASE WHEN regexp_matches(b, '^,+$') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(b, ',+$', ''), ',') END AS yp
  FROM t
)
SELECT tuple_id, kind,
       regexp_replace(CASE WHEN kind = 'year' THEN yp[1] ELSE substr(b, 1, c - 1) END,
                      '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS key,
       regexp_replace(CASE WHEN kind = 'year' THEN yp[2] ELSE substr(b, c + 1) END,
                      '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value
FROM p
WHERE (kind = 'year' AND len(yp) = 2) OR (kind <> 'year' AND c > 0)
