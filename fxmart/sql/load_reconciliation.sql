grouped AS (SELECT *, count(*) AS n FROM txn_source GROUP BY ALL),
classified AS (
  SELECT g.*, CAST(transaction_dt AS DATE) AS day,
    (operation_id IS NULL OR account_number_from IS NULL OR account_number_to IS NULL OR currency_code IS NULL
      OR country IS NULL OR status IS NULL OR transaction_type IS NULL OR amount IS NULL
      OR NOT regexp_full_match(operation_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
      OR strlen(country) > 2000 OR strlen(status) > 500 OR strlen(transaction_type) > 500) AS bad
  FROM grouped g)
SELECT day, CAST(sum(n) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(count(*) FILTER (WHERE day IS NOT NULL AND NOT bad) AS BIGINT) AS staged_rows,
  CAST(count(*) FILTER (WHERE day IS NOT NULL AND bad) AS BIGINT) AS rejected_rows
FROM classified GROUP BY day
