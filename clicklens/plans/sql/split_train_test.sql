-- Split of every distinct impression id by the seeded md5 rule.
SELECT DISTINCT impression_id, CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM click_log
