upsert_new AS (SELECT * FROM new_mart
  WHERE date_update BETWEEN DATE '2022-09-30' AND DATE '2022-11-01'
    AND date_update NOT IN (SELECT day FROM rate_conflicts)),
SELECT m.date_update, m.currency_from,
  CASE WHEN n.currency_from IS NULL THEN m.amount_total ELSE n.amount_total END AS amount_total,
  CASE WHEN n.currency_from IS NULL THEN m.cnt_transactions ELSE n.cnt_transactions END AS cnt_transactions,
  CASE WHEN n.currency_from IS NULL THEN m.avg_transactions_per_account ELSE n.avg_transactions_per_account END AS avg_transactions_per_account,
  CASE WHEN n.currency_from IS NULL THEN m.cnt_accounts_make_transactions ELSE n.cnt_accounts_make_transactions END AS cnt_accounts_make_transactions
FROM mart_prior m LEFT JOIN upsert_new n ON m.date_update = n.date_update AND m.currency_from = n.currency_from
UNION ALL
SELECT n.* FROM upsert_new n
WHERE NOT EXISTS (SELECT 1 FROM mart_prior m WHERE m.date_update = n.date_update AND m.currency_from = n.currency_from)
