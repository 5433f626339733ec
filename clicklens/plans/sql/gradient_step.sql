-- One mean-gradient step from the default given weights.
WITH z AS (SELECT *, -1.0 + 0.05 * coalesce(CAST(I0 AS DOUBLE), 0.0) + 0.001 * coalesce(CAST(I1 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I2 AS DOUBLE), 0.0) + 0.02 * coalesce(CAST(I3 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I4 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I5 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I6 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I7 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I8 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I9 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I10 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I11 AS DOUBLE), 0.0) + 0.0 * coalesce(CAST(I12 AS DOUBLE), 0.0) AS z FROM click_log), r AS (SELECT *, (CASE WHEN z >= 0 THEN 1.0 / (1.0 + exp(-abs(z))) ELSE exp(-abs(z)) / (1.0 + exp(-abs(z))) END) - Label AS r FROM z),
g AS (SELECT avg(r * 1.0) AS g0, avg(r * coalesce(CAST(I0 AS DOUBLE), 0.0)) AS g1, avg(r * coalesce(CAST(I1 AS DOUBLE), 0.0)) AS g2, avg(r * coalesce(CAST(I2 AS DOUBLE), 0.0)) AS g3, avg(r * coalesce(CAST(I3 AS DOUBLE), 0.0)) AS g4, avg(r * coalesce(CAST(I4 AS DOUBLE), 0.0)) AS g5, avg(r * coalesce(CAST(I5 AS DOUBLE), 0.0)) AS g6, avg(r * coalesce(CAST(I6 AS DOUBLE), 0.0)) AS g7, avg(r * coalesce(CAST(I7 AS DOUBLE), 0.0)) AS g8, avg(r * coalesce(CAST(I8 AS DOUBLE), 0.0)) AS g9, avg(r * coalesce(CAST(I9 AS DOUBLE), 0.0)) AS g10, avg(r * coalesce(CAST(I10 AS DOUBLE), 0.0)) AS g11, avg(r * coalesce(CAST(I11 AS DOUBLE), 0.0)) AS g12, avg(r * coalesce(CAST(I12 AS DOUBLE), 0.0)) AS g13 FROM r)
SELECT 0 AS position, -1.0 - 0.1 * (g0) AS weight FROM g
UNION ALL
SELECT 1 AS position, 0.05 - 0.1 * (g1) AS weight FROM g
UNION ALL
SELECT 2 AS position, 0.001 - 0.1 * (g2) AS weight FROM g
UNION ALL
SELECT 3 AS position, 0.0 - 0.1 * (g3) AS weight FROM g
UNION ALL
SELECT 4 AS position, 0.02 - 0.1 * (g4) AS weight FROM g
UNION ALL
SELECT 5 AS position, 0.0 - 0.1 * (g5) AS weight FROM g
UNION ALL
SELECT 6 AS position, 0.0 - 0.1 * (g6) AS weight FROM g
UNION ALL
SELECT 7 AS position, 0.0 - 0.1 * (g7) AS weight FROM g
UNION ALL
SELECT 8 AS position, 0.0 - 0.1 * (g8) AS weight FROM g
UNION ALL
SELECT 9 AS position, 0.0 - 0.1 * (g9) AS weight FROM g
UNION ALL
SELECT 10 AS position, 0.0 - 0.1 * (g10) AS weight FROM g
UNION ALL
SELECT 11 AS position, 0.0 - 0.1 * (g11) AS weight FROM g
UNION ALL
SELECT 12 AS position, 0.0 - 0.1 * (g12) AS weight FROM g
UNION ALL
SELECT 13 AS position, 0.0 - 0.1 * (g13) AS weight FROM g
