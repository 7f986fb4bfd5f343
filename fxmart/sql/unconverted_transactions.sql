SELECT CAST(e.transaction_dt AS DATE) AS day, e.currency_code, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(sum(e.amount) AS BIGINT) AS amount_original, CAST(count(DISTINCT e.account_number_from) AS BIGINT) AS n_accounts
FROM eligible e
WHERE e.currency_code <> 420 AND NOT EXISTS (
  SELECT 1 FROM base_rates r WHERE r.currency_code = e.currency_code AND r.day = CAST(e.transaction_dt AS DATE))
GROUP BY 1, 2
