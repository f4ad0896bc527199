-- Daily active users over distinct users of the trailing 28 days, on every date of each product's span.
WITH ud AS (SELECT DISTINCT product, user_id, session_date FROM user_sessions WHERE session_type = 'active'),
b AS (SELECT product, min(session_date) AS lo, max(session_date) AS hi FROM ud GROUP BY product),
spine AS (SELECT product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS activity_date FROM b),
r AS (SELECT s.product, s.activity_date, count(DISTINCT ud.user_id)::BIGINT AS rolling_users
      FROM spine s LEFT JOIN ud ON ud.product = s.product AND ud.session_date BETWEEN s.activity_date - 27 AND s.activity_date
      GROUP BY ALL),
d AS (SELECT product, session_date AS activity_date, count(DISTINCT user_id) AS dau FROM ud GROUP BY ALL)
SELECT r.product, r.activity_date, coalesce(d.dau, 0)::BIGINT AS dau, r.rolling_users,
  round(CAST(100.0::DOUBLE * coalesce(d.dau, 0) / NULLIF(r.rolling_users, 0) AS DECIMAL(38,10)), 1)::DOUBLE AS stickiness_pct
FROM r LEFT JOIN d USING (product, activity_date) ORDER BY r.product, r.activity_date
