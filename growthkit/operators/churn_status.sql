-- Users classified by days idle on 2026-04-30 (14 at risk, 30 churned), profiled per product and segment.
WITH users AS (SELECT DISTINCT * FROM accounts),
s AS (SELECT user_id, max(session_date) AS last_d, count(DISTINCT session_date) AS active_days
      FROM user_sessions WHERE session_type = 'active' GROUP BY user_id),
c AS (
  SELECT u.product, u.segment, s.active_days, DATE '2026-04-30' - s.last_d AS idle,
    CASE WHEN s.last_d IS NULL THEN 'never_activated'
         WHEN DATE '2026-04-30' - s.last_d >= 30 THEN 'churned'
         WHEN DATE '2026-04-30' - s.last_d >= 14 THEN 'at_risk' ELSE 'active' END AS churn_status
  FROM users u LEFT JOIN s USING (user_id)),
g AS (SELECT product, segment, churn_status, count(*)::BIGINT AS user_count,
        round(CAST(avg(active_days) AS DECIMAL(38,10)), 1)::DOUBLE AS avg_active_days,
        round(CAST(avg(idle) AS DECIMAL(38,10)), 1)::DOUBLE AS avg_days_since_last_session
      FROM c GROUP BY ALL)
SELECT *, round(CAST(100.0::DOUBLE * user_count / sum(user_count) OVER (PARTITION BY product) AS DECIMAL(38,10)), 1)::DOUBLE
  AS pct_of_product_users
FROM g ORDER BY product, churn_status, user_count DESC
