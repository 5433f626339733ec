-- Late landings and the largest delay per event day.
WITH d AS (SELECT CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS event_day, epoch_us(ingest_time) - epoch_us(event_time) AS delay FROM click_log)
SELECT event_day, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE delay > 3600000000) AS BIGINT) AS late_1h, CAST(count(*) FILTER (WHERE delay > 86400000000) AS BIGINT) AS late_1d, CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_s FROM d GROUP BY event_day
