SELECT date_update, currency_from, amount_total FROM new_mart
