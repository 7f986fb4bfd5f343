SELECT * FROM mart_prior
WHERE currency_from IS NULL OR amount_total IS NULL OR cnt_transactions IS NULL
  OR avg_transactions_per_account IS NULL OR cnt_accounts_make_transactions IS NULL
