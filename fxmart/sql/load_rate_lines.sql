SELECT file_name, line_no, ok, date_update, currency_code, currency_code_with, currency_with_div FROM rate_lines_parsed
