SELECT CAST(transaction_dt AS DATE) AS date_update, operation_id, currency_code AS currency_from,
  CAST(amount AS DECIMAL(24,2)) AS amount, account_number_from
FROM txn_staged WHERE currency_code = 420
UNION ALL
SELECT CAST(t.transaction_dt AS DATE), t.operation_id, t.currency_code,
  CAST(CAST(t.amount AS DECIMAL(20,0)) * r.currency_with_div AS DECIMAL(24,2)), t.account_number_from
FROM txn_staged t JOIN base_rates r ON t.currency_code = r.currency_code AND CAST(t.transaction_dt AS DATE) = r.day
WHERE t.currency_code <> 420
