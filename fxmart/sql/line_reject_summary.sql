file_rows AS (
  SELECT file_name, line, CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})(/[^/]*|[.][^/.]*)$', 1) AS DATE) AS day
  FROM txn_lines GROUP BY 1, 2),
file_classified AS (
  SELECT f.file_name,
    coalesce(p.parse_rule,
      CASE
        WHEN p.operation_id IS NULL OR p.account_number_from IS NULL OR p.account_number_to IS NULL
          OR p.currency_code IS NULL OR p.country IS NULL OR p.status IS NULL
          OR p.transaction_type IS NULL OR p.amount IS NULL THEN 'null'
        WHEN NOT regexp_full_match(p.operation_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'uuid'
        WHEN strlen(p.country) > 2000 OR strlen(p.status) > 500 OR strlen(p.transaction_type) > 500 THEN 'length'
        WHEN p.transaction_dt IS NULL OR CAST(p.transaction_dt AS DATE) <> f.day THEN 'day'
      END) AS rule
  FROM file_rows f JOIN (SELECT DISTINCT ON (file_name, line) * FROM txn_lines_parsed) p
    ON p.file_name = f.file_name AND p.line = f.line)
SELECT file_name, rule, CAST(count(*) AS BIGINT) AS n_lines FROM file_classified WHERE rule IS NOT NULL GROUP BY 1, 2
