SELECT day, CAST(count(*) AS BIGINT) AS n_keys, CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM rate_conflicts GROUP BY day
