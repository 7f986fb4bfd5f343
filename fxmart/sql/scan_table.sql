SELECT * FROM txn_staged WHERE CAST(transaction_dt AS DATE) BETWEEN DATE '2022-10-03' AND DATE '2022-10-07'
