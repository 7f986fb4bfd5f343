SELECT * FROM txn_staged WHERE CAST(transaction_dt AS DATE) <> DATE '2022-10-05'
UNION ALL
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt FROM txn_line_staged WHERE day = DATE '2022-10-05'
