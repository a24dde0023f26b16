-- Record lines occurring more than once verbatim across the exports.
WITH r AS (
  SELECT line, export_file, line_id FROM complaint_lines
  WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND NOT starts_with(regexp_replace(line, '^\x{FEFF}', ''), 'COMPLAINT ID')
)
SELECT line, count(*)::BIGINT AS occurrences, count(DISTINCT export_file)::BIGINT AS files,
       min(line_id) AS first_line_id
FROM r GROUP BY line HAVING count(*) >= 2
