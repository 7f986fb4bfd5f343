SELECT coalesce(strftime(date_update, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(date_update) % 1000000 <> 0 THEN '.' || strftime(date_update, '%f') ELSE '' END, '\N') || chr(9) || coalesce(CAST(currency_code AS VARCHAR), '\N') || chr(9) || coalesce(CAST(currency_code_with AS VARCHAR), '\N') || chr(9) || coalesce(CAST(CAST(currency_with_div AS DECIMAL(8,4)) AS VARCHAR), '\N') AS line FROM rate_source
