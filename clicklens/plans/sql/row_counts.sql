-- Rows per split, both splits always present.
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM click_log),
train AS (SELECT * FROM s WHERE split = 'train')
SELECT sp.split, CAST(count(s.impression_id) AS BIGINT) AS rows FROM (VALUES ('train'), ('test')) sp(split) LEFT JOIN s ON s.split = sp.split GROUP BY sp.split
