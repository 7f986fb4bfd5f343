bookings AS (
  SELECT account_number_from AS account, currency_code, CAST(transaction_dt AS DATE) AS day, CAST(amount AS DECIMAL(38,0)) AS booked FROM eligible
  UNION ALL
  SELECT account_number_to, currency_code, CAST(transaction_dt AS DATE), -CAST(amount AS DECIMAL(38,0)) FROM eligible),
daily AS (
  SELECT account, currency_code, day, count(*) AS n_bookings,
    coalesce(sum(booked) FILTER (booked > 0), 0) AS amount_in, coalesce(-sum(booked) FILTER (booked < 0), 0) AS amount_out
  FROM bookings GROUP BY ALL)
SELECT *, sum(amount_in - amount_out) OVER (PARTITION BY account, currency_code ORDER BY day) AS closing_balance FROM daily
