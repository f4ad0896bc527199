-- Per arm, users joined to all their active sessions and all their subscriptions; rates divide joined rows by users.
WITH users AS (SELECT DISTINCT * FROM accounts),
act AS (SELECT DISTINCT * FROM user_sessions WHERE session_type = 'active'),
subs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
                        FROM plan_changes) WHERE rn = 1),
j AS (SELECT u.user_id, u.ab_variant, u.d7_retained, u.d30_retained, s.session_id, s.duration_seconds, s.message_count,
        p.subscription_id
      FROM users u LEFT JOIN act s ON s.user_id = u.user_id LEFT JOIN subs p ON p.user_id = u.user_id)
SELECT ab_variant, count(DISTINCT user_id)::BIGINT AS total_users,
  round(CAST(avg(duration_seconds) / 60.0 AS DECIMAL(38,10)), 1)::DOUBLE AS avg_session_minutes,
  round(CAST(avg(message_count) AS DECIMAL(38,10)), 1)::DOUBLE AS avg_messages_per_session,
  round(CAST(100.0::DOUBLE * count(*) FILTER (WHERE d7_retained) / count(DISTINCT user_id) AS DECIMAL(38,10)), 1)::DOUBLE AS d7_retention_pct,
  round(CAST(100.0::DOUBLE * count(*) FILTER (WHERE d30_retained) / count(DISTINCT user_id) AS DECIMAL(38,10)), 1)::DOUBLE AS d30_retention_pct,
  round(CAST(100.0::DOUBLE * count(subscription_id) / count(DISTINCT user_id) AS DECIMAL(38,10)), 2)::DOUBLE AS pro_conversion_pct
FROM j GROUP BY ab_variant ORDER BY ab_variant
