-- Test metrics with the default given weights.
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM click_log),
train AS (SELECT * FROM s WHERE split = 'train'), z AS (SELECT Label, -1.0 + 0.05 * coalesce(CAST(I0 AS DOUBLE), 0.0) + 0.001 * coalesce(CAST(I1 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I2 AS DOUBLE), 0.0) + 0.02 * coalesce(CAST(I3 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I4 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I5 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I6 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I7 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I8 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I9 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I10 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I11 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I12 AS DOUBLE), 0.0) AS z FROM s WHERE split = 'test'), p AS (SELECT Label, CASE WHEN (CASE WHEN z >= 0 THEN 1.0 / (1.0 + exp(-abs(z))) ELSE exp(-abs(z)) / (1.0 + exp(-abs(z))) END) >= 0.5 THEN 1 ELSE 0 END AS pr FROM z),
c AS (SELECT CAST(count(*) FILTER (WHERE Label = 1 AND pr = 1) AS BIGINT) AS tp, CAST(count(*) FILTER (WHERE Label = 1 AND pr = 0) AS BIGINT) AS fn, CAST(count(*) FILTER (WHERE Label = 0 AND pr = 1) AS BIGINT) AS fp, CAST(count(*) FILTER (WHERE Label = 0 AND pr = 0) AS BIGINT) AS tn FROM p)
SELECT tp, fn, fp, tn, CASE WHEN tp + fn + fp + tn > 0 THEN (tp + tn) / (tp + fn + fp + tn) END AS accuracy, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1 FROM c
