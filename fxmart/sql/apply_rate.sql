SELECT t.operation_id, t.amount, r.currency_with_div,
  CAST(CAST(t.amount AS DECIMAL(20,0)) * r.currency_with_div AS DECIMAL(24,2)) AS amount_base
FROM txn_staged t JOIN base_rates r ON t.currency_code = r.currency_code AND CAST(t.transaction_dt AS DATE) = r.day
WHERE t.currency_code <> 420
