-- Count, mean, sample deviation, min and max of integer fields and the label on train rows.
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM click_log),
train AS (SELECT * FROM s WHERE split = 'train'),
l AS (SELECT unnest(['I0', 'I1', 'I2', 'I3', 'I4', 'I5', 'I6', 'I7', 'I8', 'I9', 'I10', 'I11', 'I12', 'Label']) AS column_name, unnest([CAST(I0 AS DOUBLE), CAST(I1 AS DOUBLE), CAST(I2 AS DOUBLE), CAST(I3 AS DOUBLE), CAST(I4 AS DOUBLE), CAST(I5 AS DOUBLE), CAST(I6 AS DOUBLE), CAST(I7 AS DOUBLE), CAST(I8 AS DOUBLE), CAST(I9 AS DOUBLE), CAST(I10 AS DOUBLE), CAST(I11 AS DOUBLE), CAST(I12 AS DOUBLE), CAST(Label AS DOUBLE)]) AS value FROM train)
SELECT column_name, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min, max(value) AS max FROM l GROUP BY column_name
