-- Per arm with each user and session counted once: session depth, D7 and D30 retention, paid conversion.
WITH users AS (SELECT DISTINCT * FROM accounts),
act AS (SELECT DISTINCT * FROM user_sessions WHERE session_type = 'active'),
subs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
                        FROM plan_changes) WHERE rn = 1),
payers AS (SELECT DISTINCT user_id FROM subs),
s AS (SELECT u.ab_variant, avg(a.duration_seconds) / 60.0 AS m, avg(a.message_count) AS msgs
      FROM act a JOIN users u USING (user_id) GROUP BY u.ab_variant),
g AS (SELECT u.ab_variant, count(*)::BIGINT AS total_users,
        count(*) FILTER (WHERE u.d7_retained) AS d7, count(*) FILTER (WHERE u.d30_retained) AS d30,
        count(p.user_id) AS paying
      FROM users u LEFT JOIN payers p USING (user_id) GROUP BY u.ab_variant)
SELECT g.ab_variant, total_users,
  round(CAST(s.m AS DECIMAL(38,10)), 1)::DOUBLE AS avg_session_minutes,
  round(CAST(s.msgs AS DECIMAL(38,10)), 1)::DOUBLE AS avg_messages_per_session,
  round(CAST(100.0::DOUBLE * d7 / total_users AS DECIMAL(38,10)), 1)::DOUBLE AS d7_retention_pct,
  round(CAST(100.0::DOUBLE * d30 / total_users AS DECIMAL(38,10)), 1)::DOUBLE AS d30_retention_pct,
  round(CAST(100.0::DOUBLE * paying / total_users AS DECIMAL(38,10)), 2)::DOUBLE AS pro_conversion_pct
FROM g LEFT JOIN s USING (ab_variant) ORDER BY g.ab_variant
