SELECT date_update, currency_code, currency_code_with, currency_with_div, day FROM valid_rates
