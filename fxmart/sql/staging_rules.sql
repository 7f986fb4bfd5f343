-- Staging rules shared by the oracle queries, as DuckDB CTEs over the input
-- tables txn_source, txn_staged, rate_source, txn_lines, rate_lines and mart_prior.
-- Each query file is appended to this list by fxmart.sql.statement().
src_classified AS (
  SELECT *, CAST(transaction_dt AS DATE) AS day,
    CASE
      WHEN operation_id IS NULL OR account_number_from IS NULL OR account_number_to IS NULL
        OR currency_code IS NULL OR country IS NULL OR status IS NULL
        OR transaction_type IS NULL OR amount IS NULL THEN 'null'
      WHEN NOT regexp_full_match(operation_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'uuid'
      WHEN strlen(country) > 2000 OR strlen(status) > 500 OR strlen(transaction_type) > 500 THEN 'length'
    END AS reason
  FROM (SELECT DISTINCT * FROM txn_source)
  WHERE transaction_dt IS NOT NULL),
staged AS (
  SELECT lower(operation_id) AS operation_id, account_number_from, account_number_to, currency_code,
    country, status, transaction_type, amount, transaction_dt
  FROM src_classified WHERE reason IS NULL),
rate_classified AS (
  SELECT date_update, currency_code, currency_code_with, currency_with_div AS raw_rate,
    CASE WHEN round(currency_with_div, 2) > -10 AND round(currency_with_div, 2) < 10
      THEN CAST(round(currency_with_div, 2) AS DECIMAL(3,2)) END AS currency_with_div,
    CAST(date_update AS DATE) AS day,
    CASE
      WHEN date_update IS NULL OR currency_code IS NULL OR currency_code_with IS NULL OR currency_with_div IS NULL THEN 'null'
      WHEN NOT (round(currency_with_div, 2) > -10 AND round(currency_with_div, 2) < 10) THEN 'range'
    END AS reason
  FROM (SELECT DISTINCT * FROM rate_source)),
valid_rates AS (
  SELECT date_update, currency_code, currency_code_with, currency_with_div, day
  FROM rate_classified WHERE reason IS NULL),
rate_conflicts AS (
  SELECT date_update, currency_code, currency_code_with, count(*) AS n_rows, CAST(date_update AS DATE) AS day
  FROM valid_rates GROUP BY date_update, currency_code, currency_code_with HAVING count(*) > 1),
base_rates AS (
  SELECT date_update, day, currency_code, currency_with_div
  FROM valid_rates WHERE currency_code_with = 420 AND currency_code <> 420),
eligible AS (
  SELECT * FROM staged
  WHERE status = 'done' AND account_number_from > 0 AND transaction_type <> 'authorisation'),
converted AS (
  SELECT CAST(transaction_dt AS DATE) AS date_update, operation_id, currency_code AS currency_from,
    CAST(amount AS DECIMAL(24,2)) AS amount, account_number_from
  FROM eligible WHERE currency_code = 420
  UNION ALL
  SELECT CAST(e.transaction_dt AS DATE), e.operation_id, e.currency_code,
    CAST(CAST(e.amount AS DECIMAL(20,0)) * r.currency_with_div AS DECIMAL(24,2)), e.account_number_from
  FROM eligible e JOIN base_rates r
    ON e.currency_code = r.currency_code AND CAST(e.transaction_dt AS DATE) = r.day
  WHERE e.currency_code <> 420),
mart_groups AS (
  SELECT date_update, currency_from, sum(amount) AS total, count(*) AS n,
    count(DISTINCT account_number_from) AS accts
  FROM converted GROUP BY date_update, currency_from),
new_mart AS (
  SELECT date_update, currency_from,
    CAST(total AS DECIMAL(16,2)) AS amount_total,
    CAST(n AS BIGINT) AS cnt_transactions,
    CAST(CAST(sign(total) * ((2 * CAST(abs(total) * 100 AS HUGEINT) + accts) // (2 * accts)) AS DECIMAL(18,0))
      * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2)) AS avg_transactions_per_account,
    CAST(accts AS BIGINT) AS cnt_accounts_make_transactions
  FROM mart_groups),
staged_eligible AS (
  SELECT * FROM txn_staged
  WHERE status = 'done' AND account_number_from > 0 AND transaction_type <> 'authorisation'),
staged_converted AS (
  SELECT CAST(transaction_dt AS DATE) AS date_update, operation_id, currency_code AS currency_from,
    CAST(amount AS DECIMAL(24,2)) AS amount, account_number_from
  FROM staged_eligible WHERE currency_code = 420
  UNION ALL
  SELECT CAST(e.transaction_dt AS DATE), e.operation_id, e.currency_code,
    CAST(CAST(e.amount AS DECIMAL(20,0)) * r.currency_with_div AS DECIMAL(24,2)), e.account_number_from
  FROM staged_eligible e JOIN base_rates r
    ON e.currency_code = r.currency_code AND CAST(e.transaction_dt AS DATE) = r.day
  WHERE e.currency_code <> 420),
staged_mart AS (
  SELECT date_update, currency_from,
    CAST(sum(amount) AS DECIMAL(16,2)) AS amount_total,
    CAST(count(*) AS BIGINT) AS cnt_transactions,
    CAST(CAST(sign(sum(amount)) * ((2 * CAST(abs(sum(amount)) * 100 AS HUGEINT) + count(DISTINCT account_number_from))
      // (2 * count(DISTINCT account_number_from))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2))
      AS avg_transactions_per_account,
    CAST(count(DISTINCT account_number_from) AS BIGINT) AS cnt_accounts_make_transactions
  FROM staged_converted GROUP BY date_update, currency_from),
txn_lines_parsed_split AS (
  SELECT file_name, line_no, line, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
  FROM txn_lines),
txn_lines_parsed_values AS (
  SELECT *,
    CASE WHEN f[1] = '\N' THEN NULL WHEN strpos(f[1], '\') = 0 THEN f[1] ELSE array_to_string(list_transform(regexp_extract_all(f[1], '(?s)\\.|[^\\]+|\\'), lambda t: CASE t WHEN '\\' THEN '\' WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) ELSE t END), '') END AS _v1,
    CASE WHEN f[2] = '\N' THEN NULL WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS _v2,
    CASE WHEN f[3] = '\N' THEN NULL WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS _v3,
    CASE WHEN f[4] = '\N' THEN NULL WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS _v4,
    CASE WHEN f[5] = '\N' THEN NULL WHEN strpos(f[5], '\') = 0 THEN f[5] ELSE array_to_string(list_transform(regexp_extract_all(f[5], '(?s)\\.|[^\\]+|\\'), lambda t: CASE t WHEN '\\' THEN '\' WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) ELSE t END), '') END AS _v5,
    CASE WHEN f[6] = '\N' THEN NULL WHEN strpos(f[6], '\') = 0 THEN f[6] ELSE array_to_string(list_transform(regexp_extract_all(f[6], '(?s)\\.|[^\\]+|\\'), lambda t: CASE t WHEN '\\' THEN '\' WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) ELSE t END), '') END AS _v6,
    CASE WHEN f[7] = '\N' THEN NULL WHEN strpos(f[7], '\') = 0 THEN f[7] ELSE array_to_string(list_transform(regexp_extract_all(f[7], '(?s)\\.|[^\\]+|\\'), lambda t: CASE t WHEN '\\' THEN '\' WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) ELSE t END), '') END AS _v7,
    CASE WHEN f[8] = '\N' THEN NULL WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS _v8,
    CASE WHEN f[9] = '\N' THEN NULL WHEN regexp_full_match(f[9], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(f[9] AS TIMESTAMP) END AS _v9
  FROM txn_lines_parsed_split),
txn_lines_parsed_ruled AS (
  SELECT *, CASE WHEN len(f) <> 9 THEN 'fields' WHEN (f[2] <> '\N' AND _v2 IS NULL) OR (f[3] <> '\N' AND _v3 IS NULL) OR (f[4] <> '\N' AND _v4 IS NULL) OR (f[8] <> '\N' AND _v8 IS NULL) OR (f[9] <> '\N' AND _v9 IS NULL) THEN 'parse' END AS parse_rule FROM txn_lines_parsed_values),
txn_lines_parsed AS (
  SELECT file_name, line_no, line, parse_rule IS NULL AS ok, parse_rule,
    CASE WHEN parse_rule IS NULL THEN _v1 END AS operation_id,
    CASE WHEN parse_rule IS NULL THEN _v2 END AS account_number_from,
    CASE WHEN parse_rule IS NULL THEN _v3 END AS account_number_to,
    CASE WHEN parse_rule IS NULL THEN _v4 END AS currency_code,
    CASE WHEN parse_rule IS NULL THEN _v5 END AS country,
    CASE WHEN parse_rule IS NULL THEN _v6 END AS status,
    CASE WHEN parse_rule IS NULL THEN _v7 END AS transaction_type,
    CASE WHEN parse_rule IS NULL THEN _v8 END AS amount,
    CASE WHEN parse_rule IS NULL THEN _v9 END AS transaction_dt
  FROM txn_lines_parsed_ruled)
,
rate_lines_parsed_split AS (
  SELECT file_name, line_no, line, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
  FROM rate_lines),
rate_lines_parsed_values AS (
  SELECT *,
    CASE WHEN f[1] = '\N' THEN NULL WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(f[1] AS TIMESTAMP) END AS _v1,
    CASE WHEN f[2] = '\N' THEN NULL WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS _v2,
    CASE WHEN f[3] = '\N' THEN NULL WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS _v3,
    CASE WHEN f[4] = '\N' THEN NULL WHEN regexp_full_match(f[4], '-?[0-9]+([.][0-9]+)?') AND CASE WHEN strpos(f[4], '.') > 0 THEN length(split_part(f[4], '.', 2)) ELSE 0 END <= 4 THEN TRY_CAST(f[4] AS DECIMAL(8,4)) END AS _v4
  FROM rate_lines_parsed_split),
rate_lines_parsed_ruled AS (
  SELECT *, CASE WHEN len(f) <> 4 THEN 'fields' WHEN (f[1] <> '\N' AND _v1 IS NULL) OR (f[2] <> '\N' AND _v2 IS NULL) OR (f[3] <> '\N' AND _v3 IS NULL) OR (f[4] <> '\N' AND _v4 IS NULL) THEN 'parse' END AS parse_rule FROM rate_lines_parsed_values),
rate_lines_parsed AS (
  SELECT file_name, line_no, line, parse_rule IS NULL AS ok, parse_rule,
    CASE WHEN parse_rule IS NULL THEN _v1 END AS date_update,
    CASE WHEN parse_rule IS NULL THEN _v2 END AS currency_code,
    CASE WHEN parse_rule IS NULL THEN _v3 END AS currency_code_with,
    CASE WHEN parse_rule IS NULL THEN _v4 END AS currency_with_div
  FROM rate_lines_parsed_ruled)
,
rate_lines_exact_split AS (
  SELECT file_name, line_no, line, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
  FROM rate_lines),
rate_lines_exact_values AS (
  SELECT *,
    CASE WHEN f[1] = '\N' THEN NULL WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(f[1] AS TIMESTAMP) END AS _v1,
    CASE WHEN f[2] = '\N' THEN NULL WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS _v2,
    CASE WHEN f[3] = '\N' THEN NULL WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS _v3,
    CASE WHEN f[4] = '\N' THEN NULL WHEN regexp_full_match(f[4], '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(regexp_replace(f[4], '^(-?[0-9]+[.][0-9]{3})[0-9]+$', '\1') AS DECIMAL(38,3)) END AS _v4
  FROM rate_lines_exact_split),
rate_lines_exact_ruled AS (
  SELECT *, CASE WHEN len(f) <> 4 THEN 'fields' WHEN (f[1] <> '\N' AND _v1 IS NULL) OR (f[2] <> '\N' AND _v2 IS NULL) OR (f[3] <> '\N' AND _v3 IS NULL) OR (f[4] <> '\N' AND _v4 IS NULL) THEN 'parse' END AS parse_rule FROM rate_lines_exact_values),
rate_lines_exact AS (
  SELECT file_name, line_no, line, parse_rule IS NULL AS ok, parse_rule,
    CASE WHEN parse_rule IS NULL THEN _v1 END AS date_update,
    CASE WHEN parse_rule IS NULL THEN _v2 END AS currency_code,
    CASE WHEN parse_rule IS NULL THEN _v3 END AS currency_code_with,
    CASE WHEN parse_rule IS NULL THEN _v4 END AS currency_with_div
  FROM rate_lines_exact_ruled)
,
txn_line_rows AS (
  SELECT CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})(/[^/]*|[.][^/.]*)$', 1) AS DATE) AS day,
    line, min(file_name) AS file_name
  FROM txn_lines GROUP BY 1, 2),
txn_line_classified AS (
  SELECT p.*, r.day,
    coalesce(p.parse_rule,
      CASE
        WHEN p.operation_id IS NULL OR p.account_number_from IS NULL OR p.account_number_to IS NULL
          OR p.currency_code IS NULL OR p.country IS NULL OR p.status IS NULL
          OR p.transaction_type IS NULL OR p.amount IS NULL THEN 'null'
        WHEN NOT regexp_full_match(p.operation_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'uuid'
        WHEN strlen(p.country) > 2000 OR strlen(p.status) > 500 OR strlen(p.transaction_type) > 500 THEN 'length'
        WHEN p.transaction_dt IS NULL OR CAST(p.transaction_dt AS DATE) <> r.day THEN 'day'
      END) AS reason
  FROM txn_line_rows r
  JOIN (SELECT DISTINCT ON (file_name, line) * FROM txn_lines_parsed) p
    ON p.file_name = r.file_name AND p.line = r.line),
txn_line_staged AS (
  SELECT DISTINCT lower(operation_id) AS operation_id, account_number_from, account_number_to, currency_code,
    country, status, transaction_type, amount, transaction_dt, day
  FROM txn_line_classified WHERE reason IS NULL)
