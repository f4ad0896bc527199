-- Weekly signup-cohort retention with the whole cohort as denominator.
WITH users AS (SELECT DISTINCT * FROM accounts WHERE activated),
c AS (SELECT user_id, product, signup_date - CAST(dayofweek(signup_date) AS INTEGER) AS cohort_week FROM users),
sizes AS (SELECT cohort_week, product, count(*)::BIGINT AS cohort_size FROM c GROUP BY ALL),
w AS (SELECT DISTINCT user_id, session_date - CAST(dayofweek(session_date) AS INTEGER) AS wk
      FROM user_sessions WHERE session_type = 'active'),
j AS (SELECT c.cohort_week, c.product, ((w.wk - c.cohort_week) // 7)::BIGINT AS weeks_since_signup, c.user_id
      FROM w JOIN c USING (user_id)),
cells AS (SELECT cohort_week, product, weeks_since_signup, count(DISTINCT user_id)::BIGINT AS active_users
          FROM j WHERE weeks_since_signup BETWEEN 0 AND 12 GROUP BY ALL)
SELECT cohort_week, product, weeks_since_signup, cohort_size, active_users,
  round(CAST(100.0::DOUBLE * active_users / cohort_size AS DECIMAL(38,10)), 1)::DOUBLE AS retention_pct
FROM cells JOIN sizes USING (cohort_week, product) ORDER BY product, cohort_week, weeks_since_signup
