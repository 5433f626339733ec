-- Mean logistic loss with the default given weights.
WITH z AS (SELECT Label, -1.0 + 0.05 * coalesce(CAST(I0 AS DOUBLE), 0.0) + 0.001 * coalesce(CAST(I1 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I2 AS DOUBLE), 0.0) + 0.02 * coalesce(CAST(I3 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I4 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I5 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I6 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I7 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I8 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I9 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I10 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I11 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I12 AS DOUBLE), 0.0) AS z FROM click_log), m AS (SELECT CASE WHEN Label = 1 THEN z ELSE -z END AS m FROM z)
SELECT CAST(count(*) AS BIGINT) AS rows, avg((greatest(-m, 0.0) + ln(1 + exp(-abs(m))))) AS loss FROM m
