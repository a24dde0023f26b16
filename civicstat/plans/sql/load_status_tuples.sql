-- The whole store after loading the 'status' tuple lines; the last line per row key wins.
WITH t AS (
  SELECT *, replace(replace(line, '(', ''), ')', '') AS b FROM report_tuples WHERE kind = 'status'
), p AS (
  SELECT *, strpos(b, ',') AS c,
         CASE WHEN regexp_matches(b, '^,+$') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(b, ',+$', ''), ',') END AS yp
  FROM t
), kv AS (
  SELECT loaded_at, source_file, line_no, tuple_id,
         regexp_replace(CASE WHEN 'status' = 'year' THEN yp[1] ELSE substr(b, 1, c - 1) END,
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS key,
         regexp_replace(CASE WHEN 'status' = 'year' THEN yp[2] ELSE substr(b, c + 1) END,
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value
  FROM p
  WHERE ('status' = 'year' AND len(yp) = 2) OR ('status' <> 'year' AND c > 0)
), ranked AS (
  SELECT 'status#' || key AS row_key, key, value, loaded_at,
         row_number() OVER (PARTITION BY 'status#' || key
                            ORDER BY loaded_at DESC, source_file DESC, line_no DESC, tuple_id DESC) AS rn
  FROM kv
), new AS (
  SELECT row_key, 'status' AS kind, 'status' AS family, 'status_type' AS qualifier, key AS label,
         value, loaded_at AS written_at
  FROM ranked WHERE rn = 1
)
SELECT * FROM new
UNION ALL
SELECT row_key, kind, family, qualifier, label, value, written_at FROM metrics_snapshot
WHERE row_key NOT IN (SELECT row_key FROM new)
