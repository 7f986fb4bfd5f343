SELECT operation_id, currency_code, amount, transaction_dt, currency_code = 420 AS is_base FROM txn_staged
