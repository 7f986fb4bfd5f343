SELECT date_update, currency_code, currency_code_with, currency_with_div,
  CASE WHEN round(currency_with_div, 2) > -10 AND round(currency_with_div, 2) < 10 THEN CAST(round(currency_with_div, 2) AS DECIMAL(3,2)) END AS rate_staged,
  coalesce(round(currency_with_div, 2) > -10 AND round(currency_with_div, 2) < 10, false) AS fits
FROM rate_source
