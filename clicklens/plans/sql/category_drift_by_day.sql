-- Rows, NULLs and values outside the train keep-set per event day and category field.
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM click_log),
train AS (SELECT * FROM s WHERE split = 'train'),
l AS (SELECT unnest(['C0', 'C1', 'C2', 'C3', 'C4', 'C5', 'C6', 'C7', 'C8', 'C9', 'C10', 'C11', 'C12', 'C13', 'C14', 'C15', 'C16', 'C17', 'C18', 'C19', 'C20', 'C21', 'C22', 'C23', 'C24', 'C25']) AS column_name, unnest([CAST(C0 AS VARCHAR), CAST(C1 AS VARCHAR), CAST(C2 AS VARCHAR), CAST(C3 AS VARCHAR), CAST(C4 AS VARCHAR), CAST(C5 AS VARCHAR), CAST(C6 AS VARCHAR), CAST(C7 AS VARCHAR), CAST(C8 AS VARCHAR), CAST(C9 AS VARCHAR), CAST(C10 AS VARCHAR), CAST(C11 AS VARCHAR), CAST(C12 AS VARCHAR), CAST(C13 AS VARCHAR), CAST(C14 AS VARCHAR), CAST(C15 AS VARCHAR), CAST(C16 AS VARCHAR), CAST(C17 AS VARCHAR), CAST(C18 AS VARCHAR), CAST(C19 AS VARCHAR), CAST(C20 AS VARCHAR), CAST(C21 AS VARCHAR), CAST(C22 AS VARCHAR), CAST(C23 AS VARCHAR), CAST(C24 AS VARCHAR), CAST(C25 AS VARCHAR)]) AS value FROM train),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM l GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM c),
modes AS (SELECT column_name, value AS mode, n FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS k FROM c WHERE value IS NOT NULL) WHERE k = 1),
keep AS (SELECT column_name, value FROM r WHERE rank <= 3 AND value IS NOT NULL UNION SELECT column_name, mode FROM modes),
u AS (SELECT CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS event_day, unnest(['C0', 'C1', 'C2', 'C3', 'C4', 'C5', 'C6', 'C7', 'C8', 'C9', 'C10', 'C11', 'C12', 'C13', 'C14', 'C15', 'C16', 'C17', 'C18', 'C19', 'C20', 'C21', 'C22', 'C23', 'C24', 'C25']) AS column_name, unnest([CAST(C0 AS VARCHAR), CAST(C1 AS VARCHAR), CAST(C2 AS VARCHAR), CAST(C3 AS VARCHAR), CAST(C4 AS VARCHAR), CAST(C5 AS VARCHAR), CAST(C6 AS VARCHAR), CAST(C7 AS VARCHAR), CAST(C8 AS VARCHAR), CAST(C9 AS VARCHAR), CAST(C10 AS VARCHAR), CAST(C11 AS VARCHAR), CAST(C12 AS VARCHAR), CAST(C13 AS VARCHAR), CAST(C14 AS VARCHAR), CAST(C15 AS VARCHAR), CAST(C16 AS VARCHAR), CAST(C17 AS VARCHAR), CAST(C18 AS VARCHAR), CAST(C19 AS VARCHAR), CAST(C20 AS VARCHAR), CAST(C21 AS VARCHAR), CAST(C22 AS VARCHAR), CAST(C23 AS VARCHAR), CAST(C24 AS VARCHAR), CAST(C25 AS VARCHAR)]) AS value FROM click_log),
k AS (SELECT u.event_day, u.column_name, u.value, kk.value AS kept FROM u LEFT JOIN keep kk ON kk.column_name = u.column_name AND kk.value = u.value)
SELECT event_day, column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE value IS NOT NULL AND kept IS NULL) AS BIGINT) AS collapsed,
  count(*) FILTER (WHERE value IS NOT NULL AND kept IS NULL) / count(*) AS collapsed_rate FROM k GROUP BY event_day, column_name
