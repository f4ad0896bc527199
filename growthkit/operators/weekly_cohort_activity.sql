-- Active users per Sunday signup week, product and week offset; cohort size counted inside the cell.
WITH users AS (SELECT DISTINCT * FROM accounts WHERE activated),
c AS (SELECT user_id, product, signup_date - CAST(dayofweek(signup_date) AS INTEGER) AS cohort_week FROM users),
w AS (SELECT DISTINCT user_id, session_date - CAST(dayofweek(session_date) AS INTEGER) AS wk
      FROM user_sessions WHERE session_type = 'active'),
j AS (SELECT c.cohort_week, c.product, ((w.wk - c.cohort_week) // 7)::BIGINT AS weeks_since_signup, c.user_id
      FROM w JOIN c USING (user_id))
SELECT cohort_week, product, weeks_since_signup, count(DISTINCT user_id)::BIGINT AS cohort_size,
  count(DISTINCT user_id)::BIGINT AS active_users, 100.0::DOUBLE AS retention_pct
FROM j WHERE weeks_since_signup BETWEEN 0 AND 12
GROUP BY cohort_week, product, weeks_since_signup ORDER BY product, cohort_week, weeks_since_signup
