SELECT date_update, currency_code, currency_code_with, currency_with_div FROM valid_rates
WHERE day = DATE '2022-10-05' AND NOT EXISTS (SELECT 1 FROM rate_conflicts WHERE day = DATE '2022-10-05')
