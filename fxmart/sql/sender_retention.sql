weeks AS (SELECT DISTINCT account_number_from AS sender, CAST(date_trunc('week', transaction_dt) AS DATE) AS week FROM eligible),
cohorts AS (SELECT sender, min(week) AS cohort_week FROM weeks GROUP BY sender),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week),
grid AS (SELECT cohort_week, cohort_size, unnest(range(0, (SELECT max(week) FROM weeks) - cohort_week + 7, 7)) // 7 AS week_no FROM sizes)
SELECT g.cohort_week, g.week_no, g.cohort_size,
  (SELECT count(*) FROM cohorts c JOIN weeks w USING (sender)
   WHERE c.cohort_week = g.cohort_week AND w.week = g.cohort_week + CAST(7 * g.week_no AS INTEGER)) AS active_senders
FROM grid g
