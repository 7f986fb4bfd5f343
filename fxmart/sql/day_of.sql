SELECT operation_id, transaction_dt, CAST(transaction_dt AS DATE) AS day FROM txn_source
