SELECT date_update, currency_from, cnt_transactions FROM new_mart
