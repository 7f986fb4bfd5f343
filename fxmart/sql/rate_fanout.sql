multi AS (SELECT day, currency_code, count(*) AS n_rates FROM base_rates GROUP BY 1, 2 HAVING count(*) >= 2),
tx AS (SELECT CAST(transaction_dt AS DATE) AS day, currency_code, count(*) AS n FROM eligible GROUP BY 1, 2)
SELECT m.day, m.currency_code, CAST(m.n_rates AS BIGINT) AS n_rates, CAST(coalesce(t.n, 0) AS BIGINT) AS n_transactions,
  CAST(coalesce(t.n, 0) * (m.n_rates - 1) AS BIGINT) AS extra_rows
FROM multi m LEFT JOIN tx t ON t.day = m.day AND t.currency_code = m.currency_code
