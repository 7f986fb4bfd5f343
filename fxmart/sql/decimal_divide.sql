scaled AS (
  SELECT *, CAST(amount_total * 100 AS HUGEINT) AS cents, CAST(cnt_accounts_make_transactions AS HUGEINT) AS n FROM mart_prior),
rounded AS (
  SELECT *, sign(cents) * ((2 * abs(cents) * CAST(10000000000000000 AS HUGEINT) + n) // (2 * n)) AS q FROM scaled)
SELECT date_update, currency_from, amount_total, cnt_accounts_make_transactions,
  CAST(CASE WHEN q < 0 THEN '-' ELSE '' END || CAST(abs(q) // CAST(1000000000000000000 AS HUGEINT) AS VARCHAR) || '.'
    || lpad(CAST(abs(q) % CAST(1000000000000000000 AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS quotient
FROM rounded
