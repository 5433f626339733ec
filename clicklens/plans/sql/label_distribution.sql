-- Rows per split and label.
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM click_log),
train AS (SELECT * FROM s WHERE split = 'train')
SELECT split, Label, CAST(count(*) AS BIGINT) AS rows FROM s GROUP BY split, Label
