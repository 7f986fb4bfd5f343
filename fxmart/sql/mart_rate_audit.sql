SELECT m.date_update, m.currency_from, count(*) AS n_rates, min(r.currency_with_div) AS min_rate, max(r.currency_with_div) AS max_rate
FROM new_mart m JOIN base_rates r ON r.day = m.date_update AND r.currency_code = m.currency_from
GROUP BY ALL
