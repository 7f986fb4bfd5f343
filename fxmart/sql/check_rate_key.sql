SELECT date_update, currency_code, currency_code_with, CAST(n_rows AS BIGINT) AS n_rows, day FROM rate_conflicts
