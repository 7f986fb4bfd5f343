SELECT e.operation_id, e.account_number_from, e.account_number_to, e.currency_code, e.amount, e.transaction_dt,
  count(*) OVER recent AS n_24h,
  CAST(coalesce(sum(e.amount) OVER recent_currency, 0) AS DECIMAL(38,0)) AS amount_24h,
  max(e.transaction_dt) OVER earlier AS previous_dt,
  count(*) OVER earlier_receiver = 0 AS new_receiver
FROM eligible e
WINDOW
  recent AS (PARTITION BY account_number_from ORDER BY transaction_dt RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  recent_currency AS (PARTITION BY account_number_from, currency_code ORDER BY transaction_dt RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  earlier AS (PARTITION BY account_number_from ORDER BY transaction_dt RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  earlier_receiver AS (PARTITION BY account_number_from, account_number_to ORDER BY transaction_dt RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
