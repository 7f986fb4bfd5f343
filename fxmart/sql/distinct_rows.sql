SELECT DISTINCT * FROM txn_source
