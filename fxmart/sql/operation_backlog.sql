days AS (SELECT DISTINCT CAST(transaction_dt AS DATE) AS day FROM staged),
standing AS (
  SELECT d.day, s.operation_id, first(s.status ORDER BY s.transaction_dt DESC, s.status) AS status, max(s.transaction_dt) AS last_dt
  FROM days d JOIN staged s ON CAST(s.transaction_dt AS DATE) <= d.day GROUP BY d.day, s.operation_id)
SELECT day, status, count(*) AS n_operations, count(*) FILTER (CAST(last_dt AS DATE) = day) AS n_today, min(last_dt) AS oldest_dt
FROM standing GROUP BY day, status
