-- Invalid lines of latest copies with the reason.
WITH latest AS (SELECT l.* FROM log_lines l JOIN (SELECT file_name, max(delivered_at) AS d FROM log_lines GROUP BY file_name) m ON m.file_name = l.file_name AND m.d = l.delivered_at),
t AS (SELECT *, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts FROM latest),
k AS (SELECT * FROM t WHERE regexp_replace(line, '\r$', '') <> '' AND parts[1] <> 'Label'),
c AS (SELECT *, CASE WHEN len(parts) <> 40 THEN 'field_count' WHEN trim(parts[1], ' ') NOT IN ('0', '1') THEN 'label' END AS reason FROM k)
SELECT file_name, line_no, reason, line FROM c WHERE reason IS NOT NULL
