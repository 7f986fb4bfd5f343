SELECT DISTINCT * FROM txn_source WHERE transaction_dt IS NULL
