-- Daily active users per product with the sum over the last 28 active dates and their ratio.
WITH d AS (SELECT product, session_date AS activity_date, count(DISTINCT user_id)::BIGINT AS dau
           FROM user_sessions WHERE session_type = 'active' GROUP BY ALL),
m AS (SELECT *, (sum(dau) OVER (PARTITION BY product ORDER BY activity_date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW))::BIGINT AS mau_28d FROM d)
SELECT product, activity_date, dau, mau_28d,
  round(CAST(dau::DOUBLE / mau_28d AS DECIMAL(38,10)), 3)::DOUBLE AS dau_mau_ratio
FROM m ORDER BY product, activity_date
