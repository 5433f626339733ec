-- Exact lower median of integer fields on train rows.
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM click_log),
train AS (SELECT * FROM s WHERE split = 'train'),
l AS (SELECT unnest(['I0', 'I1', 'I2', 'I3', 'I4', 'I5', 'I6', 'I7', 'I8', 'I9', 'I10', 'I11', 'I12']) AS column_name, unnest([CAST(I0 AS BIGINT), CAST(I1 AS BIGINT), CAST(I2 AS BIGINT), CAST(I3 AS BIGINT), CAST(I4 AS BIGINT), CAST(I5 AS BIGINT), CAST(I6 AS BIGINT), CAST(I7 AS BIGINT), CAST(I8 AS BIGINT), CAST(I9 AS BIGINT), CAST(I10 AS BIGINT), CAST(I11 AS BIGINT), CAST(I12 AS BIGINT)]) AS value FROM train)
SELECT column_name, CAST(count(value) AS BIGINT) AS n, CAST(quantile_disc(value, 0.5) AS INTEGER) AS median FROM l GROUP BY column_name
