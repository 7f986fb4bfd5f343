SELECT m.date_update, m.currency_from,
  count(DISTINCT account_number_from) FILTER (c.date_update = m.date_update) AS senders_1d,
  count(DISTINCT account_number_from) FILTER (c.date_update > m.date_update - 7) AS senders_7d,
  count(DISTINCT account_number_from) AS senders_30d
FROM new_mart m JOIN converted c ON c.currency_from = m.currency_from
  AND c.date_update > m.date_update - 30 AND c.date_update <= m.date_update
GROUP BY m.date_update, m.currency_from
