SELECT DISTINCT * FROM txn_source WHERE CAST(transaction_dt AS DATE) = DATE '2022-10-05'
