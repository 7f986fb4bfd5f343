SELECT * FROM txn_source WHERE transaction_type <> 'authorisation'
