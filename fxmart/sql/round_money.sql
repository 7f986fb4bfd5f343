recomputed AS (
  SELECT *, CAST(CAST(sign(amount_total) * ((2 * CAST(abs(amount_total) * 100 AS HUGEINT) + cnt_accounts_make_transactions) // (2 * cnt_accounts_make_transactions)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2)) AS avg_recomputed FROM mart_prior)
SELECT date_update, currency_from, avg_transactions_per_account, avg_recomputed,
  avg_transactions_per_account = avg_recomputed AS matches
FROM recomputed
