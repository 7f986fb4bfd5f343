bounds AS (SELECT CAST(min(date_update) AS DATE) AS lo, CAST(max(date_update) AS DATE) AS hi FROM rate_source),
currencies AS (
  SELECT DISTINCT c AS currency_code FROM (SELECT currency_code AS c FROM rate_source UNION ALL SELECT currency_code_with FROM rate_source)
  WHERE c IS NOT NULL AND c <> 420),
calendar AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds)
SELECT k.day, c.currency_code FROM calendar k, currencies c
WHERE NOT EXISTS (SELECT 1 FROM base_rates r WHERE r.day = k.day AND r.currency_code = c.currency_code)
