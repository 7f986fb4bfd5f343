SELECT 'transactions' AS table_name, CAST(0 AS BIGINT) AS n_rows
UNION ALL SELECT 'currencies', CAST(0 AS BIGINT)
UNION ALL SELECT 'currencies_by_time', CAST(0 AS BIGINT)
-- the mart is not a staging table and keeps every stored row
UNION ALL SELECT 'global_metrics', CAST(count(*) AS BIGINT) FROM mart_prior
