new_rows AS (SELECT DISTINCT * FROM staged),
old_rows AS (SELECT DISTINCT * FROM txn_staged WHERE transaction_dt IS NOT NULL),
added AS (SELECT CAST(transaction_dt AS DATE) AS day, count(*) AS n FROM (SELECT * FROM new_rows EXCEPT SELECT * FROM old_rows) GROUP BY 1),
removed AS (SELECT CAST(transaction_dt AS DATE) AS day, count(*) AS n FROM (SELECT * FROM old_rows EXCEPT SELECT * FROM new_rows) GROUP BY 1)
SELECT coalesce(a.day, r.day) AS day, CAST(coalesce(a.n, 0) AS BIGINT) AS rows_added, CAST(coalesce(r.n, 0) AS BIGINT) AS rows_removed
FROM added a FULL JOIN removed r ON a.day = r.day
