-- Unweighted means of per-user behaviour by product and segment.
WITH users AS (SELECT DISTINCT * FROM accounts),
act AS (SELECT DISTINCT * FROM user_sessions WHERE session_type = 'active'),
pu AS (SELECT user_id, count(DISTINCT session_id) AS n, sum(message_count) AS tm, avg(message_count) AS am,
         avg(duration_seconds / 60.0) AS mins, count(DISTINCT session_date) AS days,
         count(*) FILTER (WHERE features_used IS NOT NULL AND features_used <> '') AS fs
       FROM act GROUP BY user_id),
j AS (SELECT u.product, u.segment, u.d7_retained, u.d30_retained, pu.* FROM users u JOIN pu USING (user_id))
SELECT product, segment, count(*)::BIGINT AS user_count,
  round(CAST(avg(n) AS DECIMAL(38,10)), 1)::DOUBLE AS avg_sessions,
  round(CAST(avg(tm) AS DECIMAL(38,10)), 1)::DOUBLE AS avg_total_messages,
  round(CAST(avg(am) AS DECIMAL(38,10)), 1)::DOUBLE AS avg_msgs_per_session,
  round(CAST(avg(mins) AS DECIMAL(38,10)), 1)::DOUBLE AS avg_session_minutes,
  round(CAST(avg(days) AS DECIMAL(38,10)), 1)::DOUBLE AS avg_active_days,
  round(CAST(avg(fs) AS DECIMAL(38,10)), 1)::DOUBLE AS avg_feature_sessions,
  round(CAST(100.0::DOUBLE * count(*) FILTER (WHERE d7_retained) / count(*) AS DECIMAL(38,10)), 1)::DOUBLE AS d7_retention_pct,
  round(CAST(100.0::DOUBLE * count(*) FILTER (WHERE d30_retained) / count(*) AS DECIMAL(38,10)), 1)::DOUBLE AS d30_retention_pct
FROM j GROUP BY product, segment ORDER BY product, avg_total_messages DESC, segment
