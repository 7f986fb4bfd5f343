SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt, day AS load_day, reason FROM src_classified WHERE reason IS NOT NULL
