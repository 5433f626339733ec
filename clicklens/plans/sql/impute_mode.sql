-- Category fields with NULL filled by the train mode.
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM click_log),
train AS (SELECT * FROM s WHERE split = 'train'),
l AS (SELECT unnest(['C0', 'C1', 'C2', 'C3', 'C4', 'C5', 'C6', 'C7', 'C8', 'C9', 'C10', 'C11', 'C12', 'C13', 'C14', 'C15', 'C16', 'C17', 'C18', 'C19', 'C20', 'C21', 'C22', 'C23', 'C24', 'C25']) AS column_name, unnest([CAST(C0 AS VARCHAR), CAST(C1 AS VARCHAR), CAST(C2 AS VARCHAR), CAST(C3 AS VARCHAR), CAST(C4 AS VARCHAR), CAST(C5 AS VARCHAR), CAST(C6 AS VARCHAR), CAST(C7 AS VARCHAR), CAST(C8 AS VARCHAR), CAST(C9 AS VARCHAR), CAST(C10 AS VARCHAR), CAST(C11 AS VARCHAR), CAST(C12 AS VARCHAR), CAST(C13 AS VARCHAR), CAST(C14 AS VARCHAR), CAST(C15 AS VARCHAR), CAST(C16 AS VARCHAR), CAST(C17 AS VARCHAR), CAST(C18 AS VARCHAR), CAST(C19 AS VARCHAR), CAST(C20 AS VARCHAR), CAST(C21 AS VARCHAR), CAST(C22 AS VARCHAR), CAST(C23 AS VARCHAR), CAST(C24 AS VARCHAR), CAST(C25 AS VARCHAR)]) AS value FROM train),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM l GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM c),
modes AS (SELECT column_name, value AS mode, n FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS k FROM c WHERE value IS NOT NULL) WHERE k = 1),
keep AS (SELECT column_name, value FROM r WHERE rank <= 3 AND value IS NOT NULL UNION SELECT column_name, mode FROM modes)
SELECT impression_id, ingest_time, split, coalesce(C0, (SELECT mode FROM modes WHERE column_name = 'C0')) AS C0, coalesce(C1, (SELECT mode FROM modes WHERE column_name = 'C1')) AS C1, coalesce(C2, (SELECT mode FROM modes WHERE column_name = 'C2')) AS C2, coalesce(C3, (SELECT mode FROM modes WHERE column_name = 'C3')) AS C3, coalesce(C4, (SELECT mode FROM modes WHERE column_name = 'C4')) AS C4, coalesce(C5, (SELECT mode FROM modes WHERE column_name = 'C5')) AS C5, coalesce(C6, (SELECT mode FROM modes WHERE column_name = 'C6')) AS C6, coalesce(C7, (SELECT mode FROM modes WHERE column_name = 'C7')) AS C7, coalesce(C8, (SELECT mode FROM modes WHERE column_name = 'C8')) AS C8, coalesce(C9, (SELECT mode FROM modes WHERE column_name = 'C9')) AS C9, coalesce(C10, (SELECT mode FROM modes WHERE column_name = 'C10')) AS C10, coalesce(C11, (SELECT mode FROM modes WHERE column_name = 'C11')) AS C11, coalesce(C12, (SELECT mode FROM modes WHERE column_name = 'C12')) AS C12, coalesce(C13, (SELECT mode FROM modes WHERE column_name = 'C13')) AS C13, coalesce(C14, (SELECT mode FROM modes WHERE column_name = 'C14')) AS C14, coalesce(C15, (SELECT mode FROM modes WHERE column_name = 'C15')) AS C15, coalesce(C16, (SELECT mode FROM modes WHERE column_name = 'C16')) AS C16, coalesce(C17, (SELECT mode FROM modes WHERE column_name = 'C17')) AS C17, coalesce(C18, (SELECT mode FROM modes WHERE column_name = 'C18')) AS C18, coalesce(C19, (SELECT mode FROM modes WHERE column_name = 'C19')) AS C19, coalesce(C20, (SELECT mode FROM modes WHERE column_name = 'C20')) AS C20, coalesce(C21, (SELECT mode FROM modes WHERE column_name = 'C21')) AS C21, coalesce(C22, (SELECT mode FROM modes WHERE column_name = 'C22')) AS C22, coalesce(C23, (SELECT mode FROM modes WHERE column_name = 'C23')) AS C23, coalesce(C24, (SELECT mode FROM modes WHERE column_name = 'C24')) AS C24, coalesce(C25, (SELECT mode FROM modes WHERE column_name = 'C25')) AS C25 FROM s
