usable AS (SELECT currency_code, date_update, max(currency_with_div) AS rate FROM rate_source
  WHERE currency_code_with = 420 AND currency_with_div IS NOT NULL GROUP BY ALL),
valued AS (
  SELECT CAST(e.transaction_dt AS DATE) AS date_update, e.currency_code AS currency_from,
    CASE WHEN e.currency_code = 420 THEN CAST(e.amount AS DECIMAL(38,4))
      ELSE CAST(e.amount AS DECIMAL(20,0)) * u.rate END AS worth
  FROM eligible e ASOF LEFT JOIN usable u ON e.currency_code = u.currency_code AND e.transaction_dt >= u.date_update),
totals AS (
  SELECT date_update, currency_from, count(*) AS n_transactions, count(*) FILTER (worth IS NULL) AS n_unvalued,
    CAST(coalesce(sum(worth), 0) AS DECIMAL(38,4)) AS amount_asof
  FROM valued GROUP BY ALL)
SELECT t.*, m.amount_total AS amount_mart, CAST(t.amount_asof - coalesce(m.amount_total, 0) AS DECIMAL(38,4)) AS difference
FROM totals t LEFT JOIN new_mart m ON m.date_update = t.date_update AND m.currency_from = t.currency_from
