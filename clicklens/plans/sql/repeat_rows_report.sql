-- Exact repeats, versions and flipped labels per event day.
WITH v AS (SELECT CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS event_day, impression_id, ingest_time, count(*) AS copies, max(Label) AS label FROM click_log GROUP BY ALL),
i AS (SELECT event_day, impression_id, sum(copies) AS rows, count(*) AS versions, arg_min(label, ingest_time) AS first_label, arg_max(label, ingest_time) AS last_label FROM v GROUP BY ALL)
SELECT event_day, CAST(sum(rows) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS impressions, CAST(sum(rows) - sum(versions) AS BIGINT) AS exact_repeats,
  CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS versioned, CAST(count(*) FILTER (WHERE first_label = 0 AND last_label = 1) AS BIGINT) AS flipped FROM i GROUP BY event_day
