SELECT operation_id,
  CASE WHEN regexp_full_match(operation_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(operation_id) END AS operation_id_staged,
  country, status, transaction_type, transaction_dt,
  coalesce(regexp_full_match(operation_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), true)
    AND coalesce(strlen(country) <= 2000, true) AND coalesce(strlen(status) <= 500, true)
    AND coalesce(strlen(transaction_type) <= 500, true) AS fits
FROM txn_source
