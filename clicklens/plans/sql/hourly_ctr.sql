-- Impressions, clicks and click rate per event hour over current versions.
WITH cur AS (SELECT * FROM click_log QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY ingest_time DESC) = 1)
SELECT make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start, CAST(count(*) AS BIGINT) AS impressions, CAST(count(*) FILTER (WHERE Label = 1) AS BIGINT) AS clicks, count(*) FILTER (WHERE Label = 1) / count(*) AS ctr FROM cur GROUP BY 1
