-- Twenty most frequent values of I0..I10 on train rows, NULL counted.
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM click_log),
train AS (SELECT * FROM s WHERE split = 'train'),
l AS (SELECT unnest(['I0', 'I1', 'I2', 'I3', 'I4', 'I5', 'I6', 'I7', 'I8', 'I9', 'I10']) AS column_name, unnest([CAST(I0 AS VARCHAR), CAST(I1 AS VARCHAR), CAST(I2 AS VARCHAR), CAST(I3 AS VARCHAR), CAST(I4 AS VARCHAR), CAST(I5 AS VARCHAR), CAST(I6 AS VARCHAR), CAST(I7 AS VARCHAR), CAST(I8 AS VARCHAR), CAST(I9 AS VARCHAR), CAST(I10 AS VARCHAR)]) AS value FROM train),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM l GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, n FROM r WHERE rank <= 20
