SELECT * FROM txn_source WHERE status = 'done'
