marked AS (SELECT *, operation_id IN (SELECT operation_id FROM staged WHERE status = 'chargeback') AS reversed FROM converted)
SELECT date_update, currency_from, CAST(sum(amount) AS DECIMAL(16,2)) AS amount_total,
  CAST(coalesce(sum(amount) FILTER (reversed), 0) AS DECIMAL(16,2)) AS amount_reversed,
  CAST(coalesce(sum(amount) FILTER (NOT reversed), 0) AS DECIMAL(16,2)) AS amount_net,
  count(*) AS cnt_transactions, count(*) FILTER (reversed) AS cnt_reversed
FROM marked GROUP BY date_update, currency_from
