SELECT day, reason AS rule, CAST(count(*) AS BIGINT) AS n_rows FROM src_classified WHERE reason IS NOT NULL GROUP BY 1, 2
