-- First five rows by impression id and landing time.
SELECT * FROM click_log ORDER BY impression_id, ingest_time LIMIT 5
