SELECT date_update, currency_code, currency_code_with, raw_rate AS currency_with_div, day AS load_day, reason
FROM rate_classified WHERE reason IS NOT NULL
