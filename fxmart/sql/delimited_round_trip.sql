SELECT * FROM txn_source
