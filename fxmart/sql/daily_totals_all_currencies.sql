day_groups AS (
  SELECT date_update, sum(amount) AS total, count(*) AS n, count(DISTINCT account_number_from) AS accts
  FROM converted GROUP BY date_update)
SELECT date_update, CAST(total AS DECIMAL(16,2)) AS amount_total, CAST(n AS BIGINT) AS cnt_transactions,
  CAST(accts AS BIGINT) AS cnt_accounts, CAST(CAST(sign(total) * ((2 * CAST(abs(total) * 100 AS HUGEINT) + accts) // (2 * accts)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2)) AS avg_per_account
FROM day_groups
