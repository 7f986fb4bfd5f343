SELECT operation_id, currency_code AS currency_from, account_number_from, amount, transaction_dt, status, transaction_type FROM txn_staged
