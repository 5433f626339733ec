-- Label summary over complete train rows.
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM click_log),
train AS (SELECT * FROM s WHERE split = 'train')
SELECT CAST(count(*) AS BIGINT) AS n, avg(CAST(Label AS DOUBLE)) AS mean, stddev_samp(CAST(Label AS DOUBLE)) AS stddev, min(CAST(Label AS DOUBLE)) AS min, max(CAST(Label AS DOUBLE)) AS max FROM train WHERE impression_id IS NOT NULL AND event_time IS NOT NULL AND ingest_time IS NOT NULL AND Label IS NOT NULL AND I0 IS NOT NULL AND I1 IS NOT NULL AND I2 IS NOT NULL AND I3 IS NOT NULL AND I4 IS NOT NULL AND I5 IS NOT NULL AND I6 IS NOT NULL AND I7 IS NOT NULL AND I8 IS NOT NULL AND I9 IS NOT NULL AND I10 IS NOT NULL AND I11 IS NOT NULL AND I12 IS NOT NULL AND C0 IS NOT NULL AND C1 IS NOT NULL AND C2 IS NOT NULL AND C3 IS NOT NULL AND C4 IS NOT NULL AND C5 IS NOT NULL AND C6 IS NOT NULL AND C7 IS NOT NULL AND C8 IS NOT NULL AND C9 IS NOT NULL AND C10 IS NOT NULL AND C11 IS NOT NULL AND C12 IS NOT NULL AND C13 IS NOT NULL AND C14 IS NOT NULL AND C15 IS NOT NULL AND C16 IS NOT NULL AND C17 IS NOT NULL AND C18 IS NOT NULL AND C19 IS NOT NULL AND C20 IS NOT NULL AND C21 IS NOT NULL AND C22 IS NOT NULL AND C23 IS NOT NULL AND C24 IS NOT NULL AND C25 IS NOT NULL
