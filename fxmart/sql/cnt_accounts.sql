SELECT date_update, currency_from, cnt_accounts_make_transactions FROM new_mart
