-- Lines of each file's latest copy.
WITH latest AS (SELECT l.* FROM log_lines l JOIN (SELECT file_name, max(delivered_at) AS d FROM log_lines GROUP BY file_name) m ON m.file_name = l.file_name AND m.d = l.delivered_at)
SELECT file_name, delivered_at, line_no, line FROM latest
