old AS (SELECT * FROM mart_prior WHERE date_update IS NOT NULL),
fresh AS (SELECT * FROM new_mart WHERE date_update IN (SELECT date_update FROM old)),
old_keys AS (
  SELECT o.date_update, o.currency_from, max(o.amount_total) AS amount_old, count(*) AS n_old,
    count(*) FILTER (WHERE f.amount_total IS NOT DISTINCT FROM o.amount_total
      AND f.cnt_transactions IS NOT DISTINCT FROM o.cnt_transactions
      AND f.avg_transactions_per_account IS NOT DISTINCT FROM o.avg_transactions_per_account
      AND f.cnt_accounts_make_transactions IS NOT DISTINCT FROM o.cnt_accounts_make_transactions) AS n_equal
  FROM old o LEFT JOIN fresh f ON f.date_update = o.date_update AND f.currency_from = o.currency_from
  GROUP BY 1, 2)
SELECT coalesce(f.date_update, o.date_update) AS date_update, coalesce(f.currency_from, o.currency_from) AS currency_from,
  CASE WHEN o.currency_from IS NULL THEN 'new' WHEN f.currency_from IS NULL THEN 'gone'
       WHEN o.n_equal = o.n_old THEN 'same' ELSE 'changed' END AS change,
  f.amount_total AS amount_new, o.amount_old
FROM fresh f FULL JOIN old_keys o ON f.date_update = o.date_update AND f.currency_from = o.currency_from
