-- One row per user summarising active sessions, events and subscriptions.
WITH users AS (SELECT DISTINCT user_id FROM accounts),
act AS (SELECT DISTINCT * FROM user_sessions WHERE session_type = 'active'),
s AS (SELECT user_id, count(*) AS n, min(session_date) AS f, max(session_date) AS l, count(DISTINCT session_date) AS d,
        sum(message_count) AS m, count(*) FILTER (WHERE features_used IS NOT NULL AND features_used <> '') AS fs
      FROM act GROUP BY user_id),
e AS (SELECT user_id, count(DISTINCT event_id) AS ev,
        min(event_timestamp) FILTER (WHERE event_name = 'onboarding_step_completed'
          AND regexp_extract(properties, '[''"]step_name[''"]\s*:\s*[''"]([^''"]*)[''"]', 1) = 'first_message') AS fm
      FROM event_log GROUP BY user_id),
subs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
                        FROM plan_changes) WHERE rn = 1),
p AS (SELECT user_id, count(*) AS k, sum(revenue_usd) AS rev FROM subs GROUP BY user_id)
SELECT u.user_id, coalesce(s.n, 0)::BIGINT AS active_sessions, s.f AS first_active_date, s.l AS last_active_date,
  coalesce(s.d, 0)::BIGINT AS active_days, coalesce(s.m, 0)::BIGINT AS total_messages,
  coalesce(s.fs, 0)::BIGINT AS feature_sessions, coalesce(e.ev, 0)::BIGINT AS events,
  coalesce(p.k, 0)::BIGINT AS subscriptions, coalesce(p.rev, 0)::BIGINT AS revenue_usd, e.fm AS first_message_at
FROM users u LEFT JOIN s USING (user_id) LEFT JOIN e USING (user_id) LEFT JOIN p USING (user_id)
