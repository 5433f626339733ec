-- Feature layout: numerics, then processed train category values.
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split FROM click_log),
train AS (SELECT * FROM s WHERE split = 'train'),
l AS (SELECT unnest(['C0', 'C1', 'C2', 'C3', 'C4', 'C5', 'C6', 'C7', 'C8', 'C9', 'C10', 'C11', 'C12', 'C13', 'C14', 'C15', 'C16', 'C17', 'C18', 'C19', 'C20', 'C21', 'C22', 'C23', 'C24', 'C25']) AS column_name, unnest([CAST(C0 AS VARCHAR), CAST(C1 AS VARCHAR), CAST(C2 AS VARCHAR), CAST(C3 AS VARCHAR), CAST(C4 AS VARCHAR), CAST(C5 AS VARCHAR), CAST(C6 AS VARCHAR), CAST(C7 AS VARCHAR), CAST(C8 AS VARCHAR), CAST(C9 AS VARCHAR), CAST(C10 AS VARCHAR), CAST(C11 AS VARCHAR), CAST(C12 AS VARCHAR), CAST(C13 AS VARCHAR), CAST(C14 AS VARCHAR), CAST(C15 AS VARCHAR), CAST(C16 AS VARCHAR), CAST(C17 AS VARCHAR), CAST(C18 AS VARCHAR), CAST(C19 AS VARCHAR), CAST(C20 AS VARCHAR), CAST(C21 AS VARCHAR), CAST(C22 AS VARCHAR), CAST(C23 AS VARCHAR), CAST(C24 AS VARCHAR), CAST(C25 AS VARCHAR)]) AS value FROM train),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM l GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM c),
modes AS (SELECT column_name, value AS mode, n FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS k FROM c WHERE value IS NOT NULL) WHERE k = 1),
keep AS (SELECT column_name, value FROM r WHERE rank <= 3 AND value IS NOT NULL UNION SELECT column_name, mode FROM modes),
p AS (SELECT impression_id, ingest_time, split, CASE WHEN coalesce(C0, (SELECT mode FROM modes WHERE column_name = 'C0')) IN (SELECT value FROM keep WHERE column_name = 'C0') THEN coalesce(C0, (SELECT mode FROM modes WHERE column_name = 'C0')) ELSE 'rare' END AS C0, CASE WHEN coalesce(C1, (SELECT mode FROM modes WHERE column_name = 'C1')) IN (SELECT value FROM keep WHERE column_name = 'C1') THEN coalesce(C1, (SELECT mode FROM modes WHERE column_name = 'C1')) ELSE 'rare' END AS C1, CASE WHEN coalesce(C2, (SELECT mode FROM modes WHERE column_name = 'C2')) IN (SELECT value FROM keep WHERE column_name = 'C2') THEN coalesce(C2, (SELECT mode FROM modes WHERE column_name = 'C2')) ELSE 'rare' END AS C2, CASE WHEN coalesce(C3, (SELECT mode FROM modes WHERE column_name = 'C3')) IN (SELECT value FROM keep WHERE column_name = 'C3') THEN coalesce(C3, (SELECT mode FROM modes WHERE column_name = 'C3')) ELSE 'rare' END AS C3, CASE WHEN coalesce(C4, (SELECT mode FROM modes WHERE column_name = 'C4')) IN (SELECT value FROM keep WHERE column_name = 'C4') THEN coalesce(C4, (SELECT mode FROM modes WHERE column_name = 'C4')) ELSE 'rare' END AS C4, CASE WHEN coalesce(C5, (SELECT mode FROM modes WHERE column_name = 'C5')) IN (SELECT value FROM keep WHERE column_name = 'C5') THEN coalesce(C5, (SELECT mode FROM modes WHERE column_name = 'C5')) ELSE 'rare' END AS C5, CASE WHEN coalesce(C6, (SELECT mode FROM modes WHERE column_name = 'C6')) IN (SELECT value FROM keep WHERE column_name = 'C6') THEN coalesce(C6, (SELECT mode FROM modes WHERE column_name = 'C6')) ELSE 'rare' END AS C6, CASE WHEN coalesce(C7, (SELECT mode FROM modes WHERE column_name = 'C7')) IN (SELECT value FROM keep WHERE column_name = 'C7') THEN coalesce(C7, (SELECT mode FROM modes WHERE column_name = 'C7')) ELSE 'rare' END AS C7, CASE WHEN coalesce(C8, (SELECT mode FROM modes WHERE column_name = 'C8')) IN (SELECT value FROM keep WHERE column_name = 'C8') THEN coalesce(C8, (SELECT mode FROM modes WHERE column_name = 'C8')) ELSE 'rare' END AS C8, CASE WHEN coalesce(C9, (SELECT mode FROM modes WHERE column_name = 'C9')) IN (SELECT value FROM keep WHERE column_name = 'C9') THEN coalesce(C9, (SELECT mode FROM modes WHERE column_name = 'C9')) ELSE 'rare' END AS C9, CASE WHEN coalesce(C10, (SELECT mode FROM modes WHERE column_name = 'C10')) IN (SELECT value FROM keep WHERE column_name = 'C10') THEN coalesce(C10, (SELECT mode FROM modes WHERE column_name = 'C10')) ELSE 'rare' END AS C10, CASE WHEN coalesce(C11, (SELECT mode FROM modes WHERE column_name = 'C11')) IN (SELECT value FROM keep WHERE column_name = 'C11') THEN coalesce(C11, (SELECT mode FROM modes WHERE column_name = 'C11')) ELSE 'rare' END AS C11, CASE WHEN coalesce(C12, (SELECT mode FROM modes WHERE column_name = 'C12')) IN (SELECT value FROM keep WHERE column_name = 'C12') THEN coalesce(C12, (SELECT mode FROM modes WHERE column_name = 'C12')) ELSE 'rare' END AS C12, CASE WHEN coalesce(C13, (SELECT mode FROM modes WHERE column_name = 'C13')) IN (SELECT value FROM keep WHERE column_name = 'C13') THEN coalesce(C13, (SELECT mode FROM modes WHERE column_name = 'C13')) ELSE 'rare' END AS C13, CASE WHEN coalesce(C14, (SELECT mode FROM modes WHERE column_name = 'C14')) IN (SELECT value FROM keep WHERE column_name = 'C14') THEN coalesce(C14, (SELECT mode FROM modes WHERE column_name = 'C14')) ELSE 'rare' END AS C14, CASE WHEN coalesce(C15, (SELECT mode FROM modes WHERE column_name = 'C15')) IN (SELECT value FROM keep WHERE column_name = 'C15') THEN coalesce(C15, (SELECT mode FROM modes WHERE column_name = 'C15')) ELSE 'rare' END AS C15, CASE WHEN coalesce(C16, (SELECT mode FROM modes WHERE column_name = 'C16')) IN (SELECT value FROM keep WHERE column_name = 'C16') THEN coalesce(C16, (SELECT mode FROM modes WHERE column_name = 'C16')) ELSE 'rare' END AS C16, CASE WHEN coalesce(C17, (SELECT mode FROM modes WHERE column_name = 'C17')) IN (SELECT value FROM keep WHERE column_name = 'C17') THEN coalesce(C17, (SELECT mode FROM modes WHERE column_name = 'C17')) ELSE 'rare' END AS C17, CASE WHEN coalesce(C18, (SELECT mode FROM modes WHERE column_name = 'C18')) IN (SELECT value FROM keep WHERE column_name = 'C18') THEN coalesce(C18, (SELECT mode FROM modes WHERE column_name = 'C18')) ELSE 'rare' END AS C18, CASE WHEN coalesce(C19, (SELECT mode FROM modes WHERE column_name = 'C19')) IN (SELECT value FROM keep WHERE column_name = 'C19') THEN coalesce(C19, (SELECT mode FROM modes WHERE column_name = 'C19')) ELSE 'rare' END AS C19, CASE WHEN coalesce(C20, (SELECT mode FROM modes WHERE column_name = 'C20')) IN (SELECT value FROM keep WHERE column_name = 'C20') THEN coalesce(C20, (SELECT mode FROM modes WHERE column_name = 'C20')) ELSE 'rare' END AS C20, CASE WHEN coalesce(C21, (SELECT mode FROM modes WHERE column_name = 'C21')) IN (SELECT value FROM keep WHERE column_name = 'C21') THEN coalesce(C21, (SELECT mode FROM modes WHERE column_name = 'C21')) ELSE 'rare' END AS C21, CASE WHEN coalesce(C22, (SELECT mode FROM modes WHERE column_name = 'C22')) IN (SELECT value FROM keep WHERE column_name = 'C22') THEN coalesce(C22, (SELECT mode FROM modes WHERE column_name = 'C22')) ELSE 'rare' END AS C22, CASE WHEN coalesce(C23, (SELECT mode FROM modes WHERE column_name = 'C23')) IN (SELECT value FROM keep WHERE column_name = 'C23') THEN coalesce(C23, (SELECT mode FROM modes WHERE column_name = 'C23')) ELSE 'rare' END AS C23, CASE WHEN coalesce(C24, (SELECT mode FROM modes WHERE column_name = 'C24')) IN (SELECT value FROM keep WHERE column_name = 'C24') THEN coalesce(C24, (SELECT mode FROM modes WHERE column_name = 'C24')) ELSE 'rare' END AS C24, CASE WHEN coalesce(C25, (SELECT mode FROM modes WHERE column_name = 'C25')) IN (SELECT value FROM keep WHERE column_name = 'C25') THEN coalesce(C25, (SELECT mode FROM modes WHERE column_name = 'C25')) ELSE 'rare' END AS C25 FROM s),
pl AS (SELECT impression_id, ingest_time, split, unnest(['C0', 'C1', 'C2', 'C3', 'C4', 'C5', 'C6', 'C7', 'C8', 'C9', 'C10', 'C11', 'C12', 'C13', 'C14', 'C15', 'C16', 'C17', 'C18', 'C19', 'C20', 'C21', 'C22', 'C23', 'C24', 'C25']) AS column_name, unnest([CAST(C0 AS VARCHAR), CAST(C1 AS VARCHAR), CAST(C2 AS VARCHAR), CAST(C3 AS VARCHAR), CAST(C4 AS VARCHAR), CAST(C5 AS VARCHAR), CAST(C6 AS VARCHAR), CAST(C7 AS VARCHAR), CAST(C8 AS VARCHAR), CAST(C9 AS VARCHAR), CAST(C10 AS VARCHAR), CAST(C11 AS VARCHAR), CAST(C12 AS VARCHAR), CAST(C13 AS VARCHAR), CAST(C14 AS VARCHAR), CAST(C15 AS VARCHAR), CAST(C16 AS VARCHAR), CAST(C17 AS VARCHAR), CAST(C18 AS VARCHAR), CAST(C19 AS VARCHAR), CAST(C20 AS VARCHAR), CAST(C21 AS VARCHAR), CAST(C22 AS VARCHAR), CAST(C23 AS VARCHAR), CAST(C24 AS VARCHAR), CAST(C25 AS VARCHAR)]) AS value FROM p),
vc AS (SELECT DISTINCT column_name, value FROM pl WHERE split = 'train'),
vocab AS (
  SELECT CAST(i AS INTEGER) AS position, 'I' || CAST(i AS VARCHAR) AS feature, 'I' || CAST(i AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS value FROM range(0, 13) t(i)
  UNION ALL
  SELECT CAST(12 + row_number() OVER (ORDER BY CAST(substr(column_name, 2) AS INTEGER), value) AS INTEGER), column_name || '=' || value, column_name, value FROM vc)
SELECT * FROM vocab
