-- Onboarding funnel per experiment arm with the two activation rates.
WITH users AS (SELECT DISTINCT * FROM accounts),
steps AS (
  SELECT user_id,
    bool_or(regexp_extract(properties, '[''"]step_name[''"]\s*:\s*[''"]([^''"]*)[''"]', 1) = 'profile_setup') AS s2,
    bool_or(regexp_extract(properties, '[''"]step_name[''"]\s*:\s*[''"]([^''"]*)[''"]', 1) = 'first_message') AS s3
  FROM event_log WHERE event_name = 'onboarding_step_completed' GROUP BY user_id),
agg AS (
  SELECT u.ab_variant, count(*)::BIGINT AS total_users,
    (count(*) FILTER (WHERE s.s2))::BIGINT AS reached_profile_setup,
    (count(*) FILTER (WHERE s.s3))::BIGINT AS sent_first_message,
    (count(*) FILTER (WHERE u.activated))::BIGINT AS activated
  FROM users u LEFT JOIN steps s USING (user_id) GROUP BY u.ab_variant)
SELECT *,
  round(CAST(100.0::DOUBLE * sent_first_message / total_users AS DECIMAL(38,10)), 2)::DOUBLE AS activation_rate_pct,
  round(CAST(100.0::DOUBLE * activated / total_users AS DECIMAL(38,10)), 2)::DOUBLE AS full_activation_pct
FROM agg ORDER BY ab_variant
