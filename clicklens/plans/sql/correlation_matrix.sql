-- Pairwise-complete Pearson correlation of the label and integer fields on train rows.
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM click_log),
train AS (SELECT * FROM s WHERE split = 'train'),
p AS (
SELECT 'I0' AS col_a, 'Label' AS col_b, regr_count(CAST(I0 AS DOUBLE), CAST(Label AS DOUBLE)) AS n, regr_sxy(CAST(I0 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxy, regr_sxx(CAST(I0 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxx, regr_syy(CAST(I0 AS DOUBLE), CAST(Label AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I1' AS col_a, 'Label' AS col_b, regr_count(CAST(I1 AS DOUBLE), CAST(Label AS DOUBLE)) AS n, regr_sxy(CAST(I1 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxy, regr_sxx(CAST(I1 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxx, regr_syy(CAST(I1 AS DOUBLE), CAST(Label AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I1' AS col_a, 'I0' AS col_b, regr_count(CAST(I1 AS DOUBLE), CAST(I0 AS DOUBLE)) AS n, regr_sxy(CAST(I1 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxy, regr_sxx(CAST(I1 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxx, regr_syy(CAST(I1 AS DOUBLE), CAST(I0 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I2' AS col_a, 'Label' AS col_b, regr_count(CAST(I2 AS DOUBLE), CAST(Label AS DOUBLE)) AS n, regr_sxy(CAST(I2 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxy, regr_sxx(CAST(I2 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxx, regr_syy(CAST(I2 AS DOUBLE), CAST(Label AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I2' AS col_a, 'I0' AS col_b, regr_count(CAST(I2 AS DOUBLE), CAST(I0 AS DOUBLE)) AS n, regr_sxy(CAST(I2 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxy, regr_sxx(CAST(I2 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxx, regr_syy(CAST(I2 AS DOUBLE), CAST(I0 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I2' AS col_a, 'I1' AS col_b, regr_count(CAST(I2 AS DOUBLE), CAST(I1 AS DOUBLE)) AS n, regr_sxy(CAST(I2 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxy, regr_sxx(CAST(I2 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxx, regr_syy(CAST(I2 AS DOUBLE), CAST(I1 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I3' AS col_a, 'Label' AS col_b, regr_count(CAST(I3 AS DOUBLE), CAST(Label AS DOUBLE)) AS n, regr_sxy(CAST(I3 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxy, regr_sxx(CAST(I3 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxx, regr_syy(CAST(I3 AS DOUBLE), CAST(Label AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I3' AS col_a, 'I0' AS col_b, regr_count(CAST(I3 AS DOUBLE), CAST(I0 AS DOUBLE)) AS n, regr_sxy(CAST(I3 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxy, regr_sxx(CAST(I3 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxx, regr_syy(CAST(I3 AS DOUBLE), CAST(I0 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I3' AS col_a, 'I1' AS col_b, regr_count(CAST(I3 AS DOUBLE), CAST(I1 AS DOUBLE)) AS n, regr_sxy(CAST(I3 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxy, regr_sxx(CAST(I3 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxx, regr_syy(CAST(I3 AS DOUBLE), CAST(I1 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I3' AS col_a, 'I2' AS col_b, regr_count(CAST(I3 AS DOUBLE), CAST(I2 AS DOUBLE)) AS n, regr_sxy(CAST(I3 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxy, regr_sxx(CAST(I3 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxx, regr_syy(CAST(I3 AS DOUBLE), CAST(I2 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I4' AS col_a, 'Label' AS col_b, regr_count(CAST(I4 AS DOUBLE), CAST(Label AS DOUBLE)) AS n, regr_sxy(CAST(I4 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxy, regr_sxx(CAST(I4 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxx, regr_syy(CAST(I4 AS DOUBLE), CAST(Label AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I4' AS col_a, 'I0' AS col_b, regr_count(CAST(I4 AS DOUBLE), CAST(I0 AS DOUBLE)) AS n, regr_sxy(CAST(I4 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxy, regr_sxx(CAST(I4 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxx, regr_syy(CAST(I4 AS DOUBLE), CAST(I0 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I4' AS col_a, 'I1' AS col_b, regr_count(CAST(I4 AS DOUBLE), CAST(I1 AS DOUBLE)) AS n, regr_sxy(CAST(I4 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxy, regr_sxx(CAST(I4 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxx, regr_syy(CAST(I4 AS DOUBLE), CAST(I1 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I4' AS col_a, 'I2' AS col_b, regr_count(CAST(I4 AS DOUBLE), CAST(I2 AS DOUBLE)) AS n, regr_sxy(CAST(I4 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxy, regr_sxx(CAST(I4 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxx, regr_syy(CAST(I4 AS DOUBLE), CAST(I2 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I4' AS col_a, 'I3' AS col_b, regr_count(CAST(I4 AS DOUBLE), CAST(I3 AS DOUBLE)) AS n, regr_sxy(CAST(I4 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxy, regr_sxx(CAST(I4 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxx, regr_syy(CAST(I4 AS DOUBLE), CAST(I3 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I5' AS col_a, 'Label' AS col_b, regr_count(CAST(I5 AS DOUBLE), CAST(Label AS DOUBLE)) AS n, regr_sxy(CAST(I5 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxy, regr_sxx(CAST(I5 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxx, regr_syy(CAST(I5 AS DOUBLE), CAST(Label AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I5' AS col_a, 'I0' AS col_b, regr_count(CAST(I5 AS DOUBLE), CAST(I0 AS DOUBLE)) AS n, regr_sxy(CAST(I5 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxy, regr_sxx(CAST(I5 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxx, regr_syy(CAST(I5 AS DOUBLE), CAST(I0 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I5' AS col_a, 'I1' AS col_b, regr_count(CAST(I5 AS DOUBLE), CAST(I1 AS DOUBLE)) AS n, regr_sxy(CAST(I5 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxy, regr_sxx(CAST(I5 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxx, regr_syy(CAST(I5 AS DOUBLE), CAST(I1 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I5' AS col_a, 'I2' AS col_b, regr_count(CAST(I5 AS DOUBLE), CAST(I2 AS DOUBLE)) AS n, regr_sxy(CAST(I5 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxy, regr_sxx(CAST(I5 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxx, regr_syy(CAST(I5 AS DOUBLE), CAST(I2 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I5' AS col_a, 'I3' AS col_b, regr_count(CAST(I5 AS DOUBLE), CAST(I3 AS DOUBLE)) AS n, regr_sxy(CAST(I5 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxy, regr_sxx(CAST(I5 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxx, regr_syy(CAST(I5 AS DOUBLE), CAST(I3 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I5' AS col_a, 'I4' AS col_b, regr_count(CAST(I5 AS DOUBLE), CAST(I4 AS DOUBLE)) AS n, regr_sxy(CAST(I5 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxy, regr_sxx(CAST(I5 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxx, regr_syy(CAST(I5 AS DOUBLE), CAST(I4 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I6' AS col_a, 'Label' AS col_b, regr_count(CAST(I6 AS DOUBLE), CAST(Label AS DOUBLE)) AS n, regr_sxy(CAST(I6 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxy, regr_sxx(CAST(I6 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxx, regr_syy(CAST(I6 AS DOUBLE), CAST(Label AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I6' AS col_a, 'I0' AS col_b, regr_count(CAST(I6 AS DOUBLE), CAST(I0 AS DOUBLE)) AS n, regr_sxy(CAST(I6 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxy, regr_sxx(CAST(I6 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxx, regr_syy(CAST(I6 AS DOUBLE), CAST(I0 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I6' AS col_a, 'I1' AS col_b, regr_count(CAST(I6 AS DOUBLE), CAST(I1 AS DOUBLE)) AS n, regr_sxy(CAST(I6 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxy, regr_sxx(CAST(I6 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxx, regr_syy(CAST(I6 AS DOUBLE), CAST(I1 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I6' AS col_a, 'I2' AS col_b, regr_count(CAST(I6 AS DOUBLE), CAST(I2 AS DOUBLE)) AS n, regr_sxy(CAST(I6 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxy, regr_sxx(CAST(I6 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxx, regr_syy(CAST(I6 AS DOUBLE), CAST(I2 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I6' AS col_a, 'I3' AS col_b, regr_count(CAST(I6 AS DOUBLE), CAST(I3 AS DOUBLE)) AS n, regr_sxy(CAST(I6 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxy, regr_sxx(CAST(I6 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxx, regr_syy(CAST(I6 AS DOUBLE), CAST(I3 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I6' AS col_a, 'I4' AS col_b, regr_count(CAST(I6 AS DOUBLE), CAST(I4 AS DOUBLE)) AS n, regr_sxy(CAST(I6 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxy, regr_sxx(CAST(I6 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxx, regr_syy(CAST(I6 AS DOUBLE), CAST(I4 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I6' AS col_a, 'I5' AS col_b, regr_count(CAST(I6 AS DOUBLE), CAST(I5 AS DOUBLE)) AS n, regr_sxy(CAST(I6 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxy, regr_sxx(CAST(I6 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxx, regr_syy(CAST(I6 AS DOUBLE), CAST(I5 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I7' AS col_a, 'Label' AS col_b, regr_count(CAST(I7 AS DOUBLE), CAST(Label AS DOUBLE)) AS n, regr_sxy(CAST(I7 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxy, regr_sxx(CAST(I7 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxx, regr_syy(CAST(I7 AS DOUBLE), CAST(Label AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I7' AS col_a, 'I0' AS col_b, regr_count(CAST(I7 AS DOUBLE), CAST(I0 AS DOUBLE)) AS n, regr_sxy(CAST(I7 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxy, regr_sxx(CAST(I7 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxx, regr_syy(CAST(I7 AS DOUBLE), CAST(I0 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I7' AS col_a, 'I1' AS col_b, regr_count(CAST(I7 AS DOUBLE), CAST(I1 AS DOUBLE)) AS n, regr_sxy(CAST(I7 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxy, regr_sxx(CAST(I7 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxx, regr_syy(CAST(I7 AS DOUBLE), CAST(I1 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I7' AS col_a, 'I2' AS col_b, regr_count(CAST(I7 AS DOUBLE), CAST(I2 AS DOUBLE)) AS n, regr_sxy(CAST(I7 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxy, regr_sxx(CAST(I7 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxx, regr_syy(CAST(I7 AS DOUBLE), CAST(I2 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I7' AS col_a, 'I3' AS col_b, regr_count(CAST(I7 AS DOUBLE), CAST(I3 AS DOUBLE)) AS n, regr_sxy(CAST(I7 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxy, regr_sxx(CAST(I7 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxx, regr_syy(CAST(I7 AS DOUBLE), CAST(I3 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I7' AS col_a, 'I4' AS col_b, regr_count(CAST(I7 AS DOUBLE), CAST(I4 AS DOUBLE)) AS n, regr_sxy(CAST(I7 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxy, regr_sxx(CAST(I7 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxx, regr_syy(CAST(I7 AS DOUBLE), CAST(I4 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I7' AS col_a, 'I5' AS col_b, regr_count(CAST(I7 AS DOUBLE), CAST(I5 AS DOUBLE)) AS n, regr_sxy(CAST(I7 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxy, regr_sxx(CAST(I7 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxx, regr_syy(CAST(I7 AS DOUBLE), CAST(I5 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I7' AS col_a, 'I6' AS col_b, regr_count(CAST(I7 AS DOUBLE), CAST(I6 AS DOUBLE)) AS n, regr_sxy(CAST(I7 AS DOUBLE), CAST(I6 AS DOUBLE)) AS sxy, regr_sxx(CAST(I7 AS DOUBLE), CAST(I6 AS DOUBLE)) AS sxx, regr_syy(CAST(I7 AS DOUBLE), CAST(I6 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I8' AS col_a, 'Label' AS col_b, regr_count(CAST(I8 AS DOUBLE), CAST(Label AS DOUBLE)) AS n, regr_sxy(CAST(I8 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxy, regr_sxx(CAST(I8 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxx, regr_syy(CAST(I8 AS DOUBLE), CAST(Label AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I8' AS col_a, 'I0' AS col_b, regr_count(CAST(I8 AS DOUBLE), CAST(I0 AS DOUBLE)) AS n, regr_sxy(CAST(I8 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxy, regr_sxx(CAST(I8 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxx, regr_syy(CAST(I8 AS DOUBLE), CAST(I0 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I8' AS col_a, 'I1' AS col_b, regr_count(CAST(I8 AS DOUBLE), CAST(I1 AS DOUBLE)) AS n, regr_sxy(CAST(I8 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxy, regr_sxx(CAST(I8 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxx, regr_syy(CAST(I8 AS DOUBLE), CAST(I1 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I8' AS col_a, 'I2' AS col_b, regr_count(CAST(I8 AS DOUBLE), CAST(I2 AS DOUBLE)) AS n, regr_sxy(CAST(I8 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxy, regr_sxx(CAST(I8 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxx, regr_syy(CAST(I8 AS DOUBLE), CAST(I2 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I8' AS col_a, 'I3' AS col_b, regr_count(CAST(I8 AS DOUBLE), CAST(I3 AS DOUBLE)) AS n, regr_sxy(CAST(I8 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxy, regr_sxx(CAST(I8 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxx, regr_syy(CAST(I8 AS DOUBLE), CAST(I3 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I8' AS col_a, 'I4' AS col_b, regr_count(CAST(I8 AS DOUBLE), CAST(I4 AS DOUBLE)) AS n, regr_sxy(CAST(I8 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxy, regr_sxx(CAST(I8 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxx, regr_syy(CAST(I8 AS DOUBLE), CAST(I4 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I8' AS col_a, 'I5' AS col_b, regr_count(CAST(I8 AS DOUBLE), CAST(I5 AS DOUBLE)) AS n, regr_sxy(CAST(I8 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxy, regr_sxx(CAST(I8 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxx, regr_syy(CAST(I8 AS DOUBLE), CAST(I5 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I8' AS col_a, 'I6' AS col_b, regr_count(CAST(I8 AS DOUBLE), CAST(I6 AS DOUBLE)) AS n, regr_sxy(CAST(I8 AS DOUBLE), CAST(I6 AS DOUBLE)) AS sxy, regr_sxx(CAST(I8 AS DOUBLE), CAST(I6 AS DOUBLE)) AS sxx, regr_syy(CAST(I8 AS DOUBLE), CAST(I6 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I8' AS col_a, 'I7' AS col_b, regr_count(CAST(I8 AS DOUBLE), CAST(I7 AS DOUBLE)) AS n, regr_sxy(CAST(I8 AS DOUBLE), CAST(I7 AS DOUBLE)) AS sxy, regr_sxx(CAST(I8 AS DOUBLE), CAST(I7 AS DOUBLE)) AS sxx, regr_syy(CAST(I8 AS DOUBLE), CAST(I7 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I9' AS col_a, 'Label' AS col_b, regr_count(CAST(I9 AS DOUBLE), CAST(Label AS DOUBLE)) AS n, regr_sxy(CAST(I9 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxy, regr_sxx(CAST(I9 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxx, regr_syy(CAST(I9 AS DOUBLE), CAST(Label AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I9' AS col_a, 'I0' AS col_b, regr_count(CAST(I9 AS DOUBLE), CAST(I0 AS DOUBLE)) AS n, regr_sxy(CAST(I9 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxy, regr_sxx(CAST(I9 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxx, regr_syy(CAST(I9 AS DOUBLE), CAST(I0 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I9' AS col_a, 'I1' AS col_b, regr_count(CAST(I9 AS DOUBLE), CAST(I1 AS DOUBLE)) AS n, regr_sxy(CAST(I9 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxy, regr_sxx(CAST(I9 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxx, regr_syy(CAST(I9 AS DOUBLE), CAST(I1 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I9' AS col_a, 'I2' AS col_b, regr_count(CAST(I9 AS DOUBLE), CAST(I2 AS DOUBLE)) AS n, regr_sxy(CAST(I9 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxy, regr_sxx(CAST(I9 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxx, regr_syy(CAST(I9 AS DOUBLE), CAST(I2 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I9' AS col_a, 'I3' AS col_b, regr_count(CAST(I9 AS DOUBLE), CAST(I3 AS DOUBLE)) AS n, regr_sxy(CAST(I9 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxy, regr_sxx(CAST(I9 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxx, regr_syy(CAST(I9 AS DOUBLE), CAST(I3 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I9' AS col_a, 'I4' AS col_b, regr_count(CAST(I9 AS DOUBLE), CAST(I4 AS DOUBLE)) AS n, regr_sxy(CAST(I9 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxy, regr_sxx(CAST(I9 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxx, regr_syy(CAST(I9 AS DOUBLE), CAST(I4 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I9' AS col_a, 'I5' AS col_b, regr_count(CAST(I9 AS DOUBLE), CAST(I5 AS DOUBLE)) AS n, regr_sxy(CAST(I9 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxy, regr_sxx(CAST(I9 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxx, regr_syy(CAST(I9 AS DOUBLE), CAST(I5 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I9' AS col_a, 'I6' AS col_b, regr_count(CAST(I9 AS DOUBLE), CAST(I6 AS DOUBLE)) AS n, regr_sxy(CAST(I9 AS DOUBLE), CAST(I6 AS DOUBLE)) AS sxy, regr_sxx(CAST(I9 AS DOUBLE), CAST(I6 AS DOUBLE)) AS sxx, regr_syy(CAST(I9 AS DOUBLE), CAST(I6 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I9' AS col_a, 'I7' AS col_b, regr_count(CAST(I9 AS DOUBLE), CAST(I7 AS DOUBLE)) AS n, regr_sxy(CAST(I9 AS DOUBLE), CAST(I7 AS DOUBLE)) AS sxy, regr_sxx(CAST(I9 AS DOUBLE), CAST(I7 AS DOUBLE)) AS sxx, regr_syy(CAST(I9 AS DOUBLE), CAST(I7 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I9' AS col_a, 'I8' AS col_b, regr_count(CAST(I9 AS DOUBLE), CAST(I8 AS DOUBLE)) AS n, regr_sxy(CAST(I9 AS DOUBLE), CAST(I8 AS DOUBLE)) AS sxy, regr_sxx(CAST(I9 AS DOUBLE), CAST(I8 AS DOUBLE)) AS sxx, regr_syy(CAST(I9 AS DOUBLE), CAST(I8 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I10' AS col_a, 'Label' AS col_b, regr_count(CAST(I10 AS DOUBLE), CAST(Label AS DOUBLE)) AS n, regr_sxy(CAST(I10 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxy, regr_sxx(CAST(I10 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxx, regr_syy(CAST(I10 AS DOUBLE), CAST(Label AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I10' AS col_a, 'I0' AS col_b, regr_count(CAST(I10 AS DOUBLE), CAST(I0 AS DOUBLE)) AS n, regr_sxy(CAST(I10 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxy, regr_sxx(CAST(I10 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxx, regr_syy(CAST(I10 AS DOUBLE), CAST(I0 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I10' AS col_a, 'I1' AS col_b, regr_count(CAST(I10 AS DOUBLE), CAST(I1 AS DOUBLE)) AS n, regr_sxy(CAST(I10 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxy, regr_sxx(CAST(I10 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxx, regr_syy(CAST(I10 AS DOUBLE), CAST(I1 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I10' AS col_a, 'I2' AS col_b, regr_count(CAST(I10 AS DOUBLE), CAST(I2 AS DOUBLE)) AS n, regr_sxy(CAST(I10 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxy, regr_sxx(CAST(I10 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxx, regr_syy(CAST(I10 AS DOUBLE), CAST(I2 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I10' AS col_a, 'I3' AS col_b, regr_count(CAST(I10 AS DOUBLE), CAST(I3 AS DOUBLE)) AS n, regr_sxy(CAST(I10 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxy, regr_sxx(CAST(I10 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxx, regr_syy(CAST(I10 AS DOUBLE), CAST(I3 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I10' AS col_a, 'I4' AS col_b, regr_count(CAST(I10 AS DOUBLE), CAST(I4 AS DOUBLE)) AS n, regr_sxy(CAST(I10 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxy, regr_sxx(CAST(I10 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxx, regr_syy(CAST(I10 AS DOUBLE), CAST(I4 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I10' AS col_a, 'I5' AS col_b, regr_count(CAST(I10 AS DOUBLE), CAST(I5 AS DOUBLE)) AS n, regr_sxy(CAST(I10 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxy, regr_sxx(CAST(I10 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxx, regr_syy(CAST(I10 AS DOUBLE), CAST(I5 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I10' AS col_a, 'I6' AS col_b, regr_count(CAST(I10 AS DOUBLE), CAST(I6 AS DOUBLE)) AS n, regr_sxy(CAST(I10 AS DOUBLE), CAST(I6 AS DOUBLE)) AS sxy, regr_sxx(CAST(I10 AS DOUBLE), CAST(I6 AS DOUBLE)) AS sxx, regr_syy(CAST(I10 AS DOUBLE), CAST(I6 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I10' AS col_a, 'I7' AS col_b, regr_count(CAST(I10 AS DOUBLE), CAST(I7 AS DOUBLE)) AS n, regr_sxy(CAST(I10 AS DOUBLE), CAST(I7 AS DOUBLE)) AS sxy, regr_sxx(CAST(I10 AS DOUBLE), CAST(I7 AS DOUBLE)) AS sxx, regr_syy(CAST(I10 AS DOUBLE), CAST(I7 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I10' AS col_a, 'I8' AS col_b, regr_count(CAST(I10 AS DOUBLE), CAST(I8 AS DOUBLE)) AS n, regr_sxy(CAST(I10 AS DOUBLE), CAST(I8 AS DOUBLE)) AS sxy, regr_sxx(CAST(I10 AS DOUBLE), CAST(I8 AS DOUBLE)) AS sxx, regr_syy(CAST(I10 AS DOUBLE), CAST(I8 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I10' AS col_a, 'I9' AS col_b, regr_count(CAST(I10 AS DOUBLE), CAST(I9 AS DOUBLE)) AS n, regr_sxy(CAST(I10 AS DOUBLE), CAST(I9 AS DOUBLE)) AS sxy, regr_sxx(CAST(I10 AS DOUBLE), CAST(I9 AS DOUBLE)) AS sxx, regr_syy(CAST(I10 AS DOUBLE), CAST(I9 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I11' AS col_a, 'Label' AS col_b, regr_count(CAST(I11 AS DOUBLE), CAST(Label AS DOUBLE)) AS n, regr_sxy(CAST(I11 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxy, regr_sxx(CAST(I11 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxx, regr_syy(CAST(I11 AS DOUBLE), CAST(Label AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I11' AS col_a, 'I0' AS col_b, regr_count(CAST(I11 AS DOUBLE), CAST(I0 AS DOUBLE)) AS n, regr_sxy(CAST(I11 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxy, regr_sxx(CAST(I11 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxx, regr_syy(CAST(I11 AS DOUBLE), CAST(I0 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I11' AS col_a, 'I1' AS col_b, regr_count(CAST(I11 AS DOUBLE), CAST(I1 AS DOUBLE)) AS n, regr_sxy(CAST(I11 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxy, regr_sxx(CAST(I11 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxx, regr_syy(CAST(I11 AS DOUBLE), CAST(I1 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I11' AS col_a, 'I2' AS col_b, regr_count(CAST(I11 AS DOUBLE), CAST(I2 AS DOUBLE)) AS n, regr_sxy(CAST(I11 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxy, regr_sxx(CAST(I11 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxx, regr_syy(CAST(I11 AS DOUBLE), CAST(I2 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I11' AS col_a, 'I3' AS col_b, regr_count(CAST(I11 AS DOUBLE), CAST(I3 AS DOUBLE)) AS n, regr_sxy(CAST(I11 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxy, regr_sxx(CAST(I11 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxx, regr_syy(CAST(I11 AS DOUBLE), CAST(I3 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I11' AS col_a, 'I4' AS col_b, regr_count(CAST(I11 AS DOUBLE), CAST(I4 AS DOUBLE)) AS n, regr_sxy(CAST(I11 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxy, regr_sxx(CAST(I11 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxx, regr_syy(CAST(I11 AS DOUBLE), CAST(I4 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I11' AS col_a, 'I5' AS col_b, regr_count(CAST(I11 AS DOUBLE), CAST(I5 AS DOUBLE)) AS n, regr_sxy(CAST(I11 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxy, regr_sxx(CAST(I11 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxx, regr_syy(CAST(I11 AS DOUBLE), CAST(I5 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I11' AS col_a, 'I6' AS col_b, regr_count(CAST(I11 AS DOUBLE), CAST(I6 AS DOUBLE)) AS n, regr_sxy(CAST(I11 AS DOUBLE), CAST(I6 AS DOUBLE)) AS sxy, regr_sxx(CAST(I11 AS DOUBLE), CAST(I6 AS DOUBLE)) AS sxx, regr_syy(CAST(I11 AS DOUBLE), CAST(I6 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I11' AS col_a, 'I7' AS col_b, regr_count(CAST(I11 AS DOUBLE), CAST(I7 AS DOUBLE)) AS n, regr_sxy(CAST(I11 AS DOUBLE), CAST(I7 AS DOUBLE)) AS sxy, regr_sxx(CAST(I11 AS DOUBLE), CAST(I7 AS DOUBLE)) AS sxx, regr_syy(CAST(I11 AS DOUBLE), CAST(I7 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I11' AS col_a, 'I8' AS col_b, regr_count(CAST(I11 AS DOUBLE), CAST(I8 AS DOUBLE)) AS n, regr_sxy(CAST(I11 AS DOUBLE), CAST(I8 AS DOUBLE)) AS sxy, regr_sxx(CAST(I11 AS DOUBLE), CAST(I8 AS DOUBLE)) AS sxx, regr_syy(CAST(I11 AS DOUBLE), CAST(I8 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I11' AS col_a, 'I9' AS col_b, regr_count(CAST(I11 AS DOUBLE), CAST(I9 AS DOUBLE)) AS n, regr_sxy(CAST(I11 AS DOUBLE), CAST(I9 AS DOUBLE)) AS sxy, regr_sxx(CAST(I11 AS DOUBLE), CAST(I9 AS DOUBLE)) AS sxx, regr_syy(CAST(I11 AS DOUBLE), CAST(I9 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I11' AS col_a, 'I10' AS col_b, regr_count(CAST(I11 AS DOUBLE), CAST(I10 AS DOUBLE)) AS n, regr_sxy(CAST(I11 AS DOUBLE), CAST(I10 AS DOUBLE)) AS sxy, regr_sxx(CAST(I11 AS DOUBLE), CAST(I10 AS DOUBLE)) AS sxx, regr_syy(CAST(I11 AS DOUBLE), CAST(I10 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I12' AS col_a, 'Label' AS col_b, regr_count(CAST(I12 AS DOUBLE), CAST(Label AS DOUBLE)) AS n, regr_sxy(CAST(I12 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxy, regr_sxx(CAST(I12 AS DOUBLE), CAST(Label AS DOUBLE)) AS sxx, regr_syy(CAST(I12 AS DOUBLE), CAST(Label AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I12' AS col_a, 'I0' AS col_b, regr_count(CAST(I12 AS DOUBLE), CAST(I0 AS DOUBLE)) AS n, regr_sxy(CAST(I12 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxy, regr_sxx(CAST(I12 AS DOUBLE), CAST(I0 AS DOUBLE)) AS sxx, regr_syy(CAST(I12 AS DOUBLE), CAST(I0 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I12' AS col_a, 'I1' AS col_b, regr_count(CAST(I12 AS DOUBLE), CAST(I1 AS DOUBLE)) AS n, regr_sxy(CAST(I12 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxy, regr_sxx(CAST(I12 AS DOUBLE), CAST(I1 AS DOUBLE)) AS sxx, regr_syy(CAST(I12 AS DOUBLE), CAST(I1 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I12' AS col_a, 'I2' AS col_b, regr_count(CAST(I12 AS DOUBLE), CAST(I2 AS DOUBLE)) AS n, regr_sxy(CAST(I12 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxy, regr_sxx(CAST(I12 AS DOUBLE), CAST(I2 AS DOUBLE)) AS sxx, regr_syy(CAST(I12 AS DOUBLE), CAST(I2 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I12' AS col_a, 'I3' AS col_b, regr_count(CAST(I12 AS DOUBLE), CAST(I3 AS DOUBLE)) AS n, regr_sxy(CAST(I12 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxy, regr_sxx(CAST(I12 AS DOUBLE), CAST(I3 AS DOUBLE)) AS sxx, regr_syy(CAST(I12 AS DOUBLE), CAST(I3 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I12' AS col_a, 'I4' AS col_b, regr_count(CAST(I12 AS DOUBLE), CAST(I4 AS DOUBLE)) AS n, regr_sxy(CAST(I12 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxy, regr_sxx(CAST(I12 AS DOUBLE), CAST(I4 AS DOUBLE)) AS sxx, regr_syy(CAST(I12 AS DOUBLE), CAST(I4 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I12' AS col_a, 'I5' AS col_b, regr_count(CAST(I12 AS DOUBLE), CAST(I5 AS DOUBLE)) AS n, regr_sxy(CAST(I12 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxy, regr_sxx(CAST(I12 AS DOUBLE), CAST(I5 AS DOUBLE)) AS sxx, regr_syy(CAST(I12 AS DOUBLE), CAST(I5 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I12' AS col_a, 'I6' AS col_b, regr_count(CAST(I12 AS DOUBLE), CAST(I6 AS DOUBLE)) AS n, regr_sxy(CAST(I12 AS DOUBLE), CAST(I6 AS DOUBLE)) AS sxy, regr_sxx(CAST(I12 AS DOUBLE), CAST(I6 AS DOUBLE)) AS sxx, regr_syy(CAST(I12 AS DOUBLE), CAST(I6 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I12' AS col_a, 'I7' AS col_b, regr_count(CAST(I12 AS DOUBLE), CAST(I7 AS DOUBLE)) AS n, regr_sxy(CAST(I12 AS DOUBLE), CAST(I7 AS DOUBLE)) AS sxy, regr_sxx(CAST(I12 AS DOUBLE), CAST(I7 AS DOUBLE)) AS sxx, regr_syy(CAST(I12 AS DOUBLE), CAST(I7 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I12' AS col_a, 'I8' AS col_b, regr_count(CAST(I12 AS DOUBLE), CAST(I8 AS DOUBLE)) AS n, regr_sxy(CAST(I12 AS DOUBLE), CAST(I8 AS DOUBLE)) AS sxy, regr_sxx(CAST(I12 AS DOUBLE), CAST(I8 AS DOUBLE)) AS sxx, regr_syy(CAST(I12 AS DOUBLE), CAST(I8 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I12' AS col_a, 'I9' AS col_b, regr_count(CAST(I12 AS DOUBLE), CAST(I9 AS DOUBLE)) AS n, regr_sxy(CAST(I12 AS DOUBLE), CAST(I9 AS DOUBLE)) AS sxy, regr_sxx(CAST(I12 AS DOUBLE), CAST(I9 AS DOUBLE)) AS sxx, regr_syy(CAST(I12 AS DOUBLE), CAST(I9 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I12' AS col_a, 'I10' AS col_b, regr_count(CAST(I12 AS DOUBLE), CAST(I10 AS DOUBLE)) AS n, regr_sxy(CAST(I12 AS DOUBLE), CAST(I10 AS DOUBLE)) AS sxy, regr_sxx(CAST(I12 AS DOUBLE), CAST(I10 AS DOUBLE)) AS sxx, regr_syy(CAST(I12 AS DOUBLE), CAST(I10 AS DOUBLE)) AS syy FROM train
UNION ALL
SELECT 'I12' AS col_a, 'I11' AS col_b, regr_count(CAST(I12 AS DOUBLE), CAST(I11 AS DOUBLE)) AS n, regr_sxy(CAST(I12 AS DOUBLE), CAST(I11 AS DOUBLE)) AS sxy, regr_sxx(CAST(I12 AS DOUBLE), CAST(I11 AS DOUBLE)) AS sxx, regr_syy(CAST(I12 AS DOUBLE), CAST(I11 AS DOUBLE)) AS syy FROM train
)
SELECT col_a, col_b, CAST(n AS BIGINT) AS n, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r FROM p
