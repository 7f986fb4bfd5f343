SELECT file_name, line_no, ok, operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt FROM txn_lines_parsed
