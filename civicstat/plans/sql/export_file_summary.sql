-- Line counts by kind per export file.
WITH k AS (
  SELECT export_file, exported_at, line_no,
         starts_with(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                     'COMPLAINT ID') AS is_header,
         starts_with(line, chr(65279)) AS is_bom,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' AS is_blank,
         ends_with(line, chr(13)) AS is_crlf
  FROM complaint_lines
)
SELECT export_file, max(exported_at) AS exported_at, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE is_header)::BIGINT AS header_lines,
       count(*) FILTER (WHERE is_bom)::BIGINT AS bom_lines,
       count(*) FILTER (WHERE is_blank)::BIGINT AS blank_lines,
       count(*) FILTER (WHERE is_crlf)::BIGINT AS crlf_lines,
       (count(*) - count(*) FILTER (WHERE is_header) - count(*) FILTER (WHERE is_blank))::BIGINT AS record_lines,
       max(line_no) AS max_line_no
FROM k GROUP BY export_file
