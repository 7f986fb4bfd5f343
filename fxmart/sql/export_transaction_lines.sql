SELECT coalesce(replace(replace(replace(replace(operation_id, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(9) || coalesce(CAST(account_number_from AS VARCHAR), '\N') || chr(9) || coalesce(CAST(account_number_to AS VARCHAR), '\N') || chr(9) || coalesce(CAST(currency_code AS VARCHAR), '\N') || chr(9) || coalesce(replace(replace(replace(replace(country, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(status, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(transaction_type, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(9) || coalesce(CAST(amount AS VARCHAR), '\N') || chr(9) || coalesce(strftime(transaction_dt, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(transaction_dt) % 1000000 <> 0 THEN '.' || strftime(transaction_dt, '%f') ELSE '' END, '\N') AS line FROM txn_source
