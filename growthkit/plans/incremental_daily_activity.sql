-- Daily activity per product and date, computed in one pass: signups, active users, active and bounce sessions, messages.
WITH users AS (SELECT DISTINCT * FROM accounts),
s AS (SELECT DISTINCT * FROM user_sessions),
act AS (SELECT product, session_date AS activity_date,
          count(DISTINCT user_id) FILTER (WHERE session_type = 'active') AS active_users,
          count(*) FILTER (WHERE session_type = 'active') AS active_sessions,
          count(*) FILTER (WHERE session_type = 'bounce') AS bounce_sessions,
          coalesce(sum(message_count) FILTER (WHERE session_type = 'active'), 0) AS messages
        FROM s GROUP BY ALL),
sig AS (SELECT product, signup_date AS activity_date, count(*) AS signups FROM users GROUP BY ALL)
SELECT coalesce(act.product, sig.product) AS product, coalesce(act.activity_date, sig.activity_date) AS activity_date,
  coalesce(sig.signups, 0)::BIGINT AS signups, coalesce(act.active_users, 0)::BIGINT AS active_users,
  coalesce(act.active_sessions, 0)::BIGINT AS active_sessions, coalesce(act.bounce_sessions, 0)::BIGINT AS bounce_sessions,
  coalesce(act.messages, 0)::BIGINT AS messages
FROM act FULL JOIN sig ON act.product = sig.product AND act.activity_date = sig.activity_date
