SELECT *, CAST(transaction_dt AS DATE) AS day FROM txn_staged
