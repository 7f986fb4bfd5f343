SELECT * FROM txn_staged WHERE CAST(transaction_dt AS DATE) <> DATE '2022-10-05'
