SELECT operation_id, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
  first(status ORDER BY transaction_dt DESC, status) AS last_status,
  min(transaction_dt) FILTER (status = 'done') AS done_dt,
  min(transaction_dt) FILTER (status = 'chargeback') AS chargeback_dt,
  count(DISTINCT status) AS n_statuses
FROM staged GROUP BY operation_id
