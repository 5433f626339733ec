-- Probability and class of every row with the default given weights.
WITH z AS (SELECT impression_id, ingest_time, -1.0 + 0.05 * coalesce(CAST(I0 AS DOUBLE), 0.0) + 0.001 * coalesce(CAST(I1 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I2 AS DOUBLE), 0.0) + 0.02 * coalesce(CAST(I3 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I4 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I5 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I6 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I7 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I8 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I9 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I10 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I11 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I12 AS DOUBLE), 0.0) AS z FROM click_log), p AS (SELECT impression_id, ingest_time, CASE WHEN z >= 0 THEN 1.0 / (1.0 + exp(-abs(z))) ELSE exp(-abs(z)) / (1.0 + exp(-abs(z))) END AS p FROM z)
SELECT impression_id, ingest_time, p, CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS predicted FROM p
