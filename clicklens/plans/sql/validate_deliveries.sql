-- Every delivered or announced file against the manifest.
WITH per_copy AS (SELECT file_name, delivered_at, count(*) AS lines FROM log_lines GROUP BY file_name, delivered_at),
dl AS (SELECT file_name, count(*) AS copies, max(delivered_at) AS latest, arg_max(lines, delivered_at) AS actual FROM per_copy GROUP BY file_name),
e AS (SELECT DISTINCT file_name, delivered_at, expected_lines FROM deliveries),
el AS (SELECT file_name, arg_max(expected_lines, delivered_at) AS last_expected FROM e GROUP BY file_name),
f AS (SELECT coalesce(dl.file_name, el.file_name) AS file_name, dl.copies, dl.latest, dl.actual, el.last_expected FROM dl FULL OUTER JOIN el ON dl.file_name = el.file_name),
x AS (SELECT f.*, e.expected_lines AS copy_expected FROM f LEFT JOIN e ON e.file_name = f.file_name AND e.delivered_at = f.latest),
y AS (SELECT file_name, CAST(coalesce(copies, 0) AS BIGINT) AS copies, latest AS latest_delivered_at, CAST(actual AS BIGINT) AS actual_lines,
  CAST(CASE WHEN coalesce(copies, 0) = 0 THEN last_expected ELSE copy_expected END AS INTEGER) AS expected_lines FROM x)
SELECT *, CASE WHEN copies = 0 THEN 'missing' WHEN expected_lines IS NULL THEN 'unannounced' WHEN actual_lines = expected_lines THEN 'ok' WHEN actual_lines < expected_lines THEN 'short' ELSE 'long' END AS status FROM y
