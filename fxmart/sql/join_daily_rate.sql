SELECT t.operation_id, t.currency_code, t.account_number_from, t.amount, t.transaction_dt, t.status,
  t.transaction_type, r.date_update, r.currency_with_div
FROM txn_staged t JOIN base_rates r ON t.currency_code = r.currency_code AND CAST(t.transaction_dt AS DATE) = r.day
WHERE t.currency_code <> 420
