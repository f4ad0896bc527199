-- Distinct active users per product over the trailing 28 calendar days, on every date of the product's span.
WITH ud AS (SELECT DISTINCT product, user_id, session_date FROM user_sessions WHERE session_type = 'active'),
b AS (SELECT product, min(session_date) AS lo, max(session_date) AS hi FROM ud GROUP BY product),
spine AS (SELECT product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS activity_date FROM b)
SELECT s.product, s.activity_date, count(DISTINCT ud.user_id)::BIGINT AS rolling_active_users
FROM spine s LEFT JOIN ud ON ud.product = s.product AND ud.session_date BETWEEN s.activity_date - 27 AND s.activity_date
GROUP BY s.product, s.activity_date ORDER BY s.product, s.activity_date
