SELECT date_update, operation_id, currency_from, amount, account_number_from FROM converted
