-- First-week signals: users retained at day 30 among those at or above, and below, each threshold.
WITH users AS (SELECT DISTINCT user_id, product, signup_date, d30_retained FROM accounts),
s AS (SELECT DISTINCT session_id, user_id, session_date, message_count, nullif(features_used, '') AS feature
      FROM user_sessions WHERE session_type = 'active'),
v AS (SELECT u.user_id, u.product, u.d30_retained, count(DISTINCT session_date) AS active_days, count(session_id) AS sessions,
        coalesce(sum(message_count), 0)::BIGINT AS messages, count(feature) AS feature_sessions, count(DISTINCT feature) AS features
      FROM users u LEFT JOIN s ON s.user_id = u.user_id AND session_date - signup_date BETWEEN 0 AND 6 GROUP BY ALL),
l AS (UNPIVOT v ON active_days, sessions, messages, feature_sessions, features INTO NAME signal VALUE n),
t AS (SELECT DISTINCT product, signal, n AS threshold FROM l WHERE n >= 1),
c AS (SELECT t.product, t.signal, threshold, count(*) FILTER (n >= threshold) AS users_reaching,
        count(*) FILTER (n >= threshold AND d30_retained) AS retained_reaching, count(*) FILTER (n < threshold) AS users_below,
        count(*) FILTER (n < threshold AND d30_retained) AS retained_below
      FROM t JOIN l ON l.product = t.product AND l.signal = t.signal GROUP BY ALL)
SELECT *, (retained_reaching::DOUBLE * (users_below - retained_below) - (users_reaching - retained_reaching)::DOUBLE * retained_below)
  / nullif(sqrt(users_reaching::DOUBLE * users_below * (retained_reaching + retained_below)
                * (users_reaching + users_below - retained_reaching - retained_below)), 0) AS phi
FROM c
