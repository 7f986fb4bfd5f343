SELECT date_update, day, currency_code, currency_with_div FROM base_rates
