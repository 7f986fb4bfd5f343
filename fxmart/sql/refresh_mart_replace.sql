SELECT * FROM mart_prior WHERE date_update IS NULL OR date_update <> DATE '2022-10-05'
UNION ALL
SELECT * FROM staged_mart WHERE date_update = DATE '2022-10-05'
