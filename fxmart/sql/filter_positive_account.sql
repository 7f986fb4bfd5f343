SELECT * FROM txn_source WHERE account_number_from > 0
