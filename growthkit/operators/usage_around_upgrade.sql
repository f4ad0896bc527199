-- Weekly sessions and messages from 4 weeks before to 8 weeks after users leave the free plan.
WITH subs AS (SELECT * FROM plan_changes QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) = 1),
up AS (SELECT user_id, signup_date, min(change_date) AS upgraded FROM subs
       JOIN (SELECT DISTINCT user_id, signup_date FROM accounts) USING (user_id) WHERE from_plan = 'free' GROUP BY ALL),
w AS (SELECT *, unnest(range(-4, 9))::INT AS week FROM up),
o AS (SELECT *, upgraded + 7 * week AS begins, upgraded - signup_date AS days FROM w
      WHERE upgraded + 7 * week >= signup_date AND upgraded + 7 * week + 6 <= DATE '2026-04-30'),
s AS (SELECT DISTINCT session_id, user_id, session_date, message_count FROM user_sessions WHERE session_type = 'active')
SELECT CASE WHEN days <= 3 THEN '0-3 days' WHEN days <= 7 THEN '4-7 days' WHEN days <= 14 THEN '8-14 days' ELSE '15+ days' END
    AS upgrade_window, week, count(DISTINCT o.user_id) AS users, count(DISTINCT s.user_id) AS active_users,
  count(session_id) / count(DISTINCT o.user_id) AS avg_sessions,
  coalesce(sum(message_count), 0) / count(DISTINCT o.user_id) AS avg_messages
FROM o LEFT JOIN s ON s.user_id = o.user_id AND session_date BETWEEN begins AND begins + 6 GROUP BY ALL
