SELECT m.* FROM mart_prior m
WHERE m.date_update IN (SELECT date_update FROM new_mart)
  AND NOT EXISTS (SELECT 1 FROM new_mart n WHERE n.date_update = m.date_update AND n.currency_from = m.currency_from)
