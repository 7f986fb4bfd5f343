SELECT CAST(transaction_dt AS DATE) AS day, 'operation_id' AS column_name, count(*) AS null_rows FROM txn_source WHERE operation_id IS NULL GROUP BY 1
UNION ALL
SELECT CAST(transaction_dt AS DATE) AS day, 'account_number_from' AS column_name, count(*) AS null_rows FROM txn_source WHERE account_number_from IS NULL GROUP BY 1
UNION ALL
SELECT CAST(transaction_dt AS DATE) AS day, 'account_number_to' AS column_name, count(*) AS null_rows FROM txn_source WHERE account_number_to IS NULL GROUP BY 1
UNION ALL
SELECT CAST(transaction_dt AS DATE) AS day, 'currency_code' AS column_name, count(*) AS null_rows FROM txn_source WHERE currency_code IS NULL GROUP BY 1
UNION ALL
SELECT CAST(transaction_dt AS DATE) AS day, 'country' AS column_name, count(*) AS null_rows FROM txn_source WHERE country IS NULL GROUP BY 1
UNION ALL
SELECT CAST(transaction_dt AS DATE) AS day, 'status' AS column_name, count(*) AS null_rows FROM txn_source WHERE status IS NULL GROUP BY 1
UNION ALL
SELECT CAST(transaction_dt AS DATE) AS day, 'transaction_type' AS column_name, count(*) AS null_rows FROM txn_source WHERE transaction_type IS NULL GROUP BY 1
UNION ALL
SELECT CAST(transaction_dt AS DATE) AS day, 'amount' AS column_name, count(*) AS null_rows FROM txn_source WHERE amount IS NULL GROUP BY 1
