SELECT operation_id, status, transaction_dt, CAST(count(*) AS BIGINT) AS n_rows, min(amount) AS min_amount, max(amount) AS max_amount
FROM staged GROUP BY operation_id, status, transaction_dt HAVING count(*) > 1
