-- 15 equal-width bins of integer fields and the label on train rows, empty bins included.
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM click_log),
train AS (SELECT * FROM s WHERE split = 'train'),
l AS (SELECT * FROM (SELECT unnest(['I0', 'I1', 'I2', 'I3', 'I4', 'I5', 'I6', 'I7', 'I8', 'I9', 'I10', 'I11', 'I12', 'Label']) AS column_name, unnest([CAST(I0 AS DOUBLE), CAST(I1 AS DOUBLE), CAST(I2 AS DOUBLE), CAST(I3 AS DOUBLE), CAST(I4 AS DOUBLE), CAST(I5 AS DOUBLE), CAST(I6 AS DOUBLE), CAST(I7 AS DOUBLE), CAST(I8 AS DOUBLE), CAST(I9 AS DOUBLE), CAST(I10 AS DOUBLE), CAST(I11 AS DOUBLE), CAST(I12 AS DOUBLE), CAST(Label AS DOUBLE)]) AS value FROM train) WHERE value IS NOT NULL),
b AS (SELECT column_name, min(value) AS lo0, max(value) AS hi0 FROM l GROUP BY column_name),
bb AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b),
g AS (SELECT column_name, CAST(r.bin AS INTEGER) AS bin, lo + (r.bin - 1) * ((hi - lo) / 15) AS bin_lo, lo + r.bin * ((hi - lo) / 15) AS bin_hi, hi FROM bb, range(1, 16) r(bin))
SELECT g.column_name, g.bin, g.bin_lo, g.bin_hi, CAST(count(l.value) AS BIGINT) AS n
FROM g LEFT JOIN l ON l.column_name = g.column_name AND l.value >= g.bin_lo AND (l.value < g.bin_hi OR (g.bin = 15 AND l.value <= g.hi))
GROUP BY g.column_name, g.bin, g.bin_lo, g.bin_hi
