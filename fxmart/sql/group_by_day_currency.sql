SELECT date_update, currency_from, CAST(n AS BIGINT) AS n_rows FROM mart_groups
