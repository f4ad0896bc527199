-- Exact discrete percentiles of active-session minutes and messages per session product and user segment.
WITH users AS (SELECT DISTINCT * FROM accounts),
s AS (SELECT DISTINCT * FROM user_sessions WHERE session_type = 'active'),
j AS (SELECT s.product, u.segment, s.duration_seconds, s.message_count FROM s JOIN users u USING (user_id))
SELECT product, segment, count(*)::BIGINT AS sessions,
  round(CAST(quantile_disc(duration_seconds, 0.25) / 60.0 AS DECIMAL(38,10)), 1)::DOUBLE AS minutes_p25,
  round(CAST(quantile_disc(duration_seconds, 0.5) / 60.0 AS DECIMAL(38,10)), 1)::DOUBLE AS minutes_p50,
  round(CAST(quantile_disc(duration_seconds, 0.75) / 60.0 AS DECIMAL(38,10)), 1)::DOUBLE AS minutes_p75,
  round(CAST(quantile_disc(duration_seconds, 0.9) / 60.0 AS DECIMAL(38,10)), 1)::DOUBLE AS minutes_p90,
  quantile_disc(message_count, 0.5)::BIGINT AS messages_p50,
  quantile_disc(message_count, 0.9)::BIGINT AS messages_p90
FROM j GROUP BY product, segment ORDER BY product, segment
