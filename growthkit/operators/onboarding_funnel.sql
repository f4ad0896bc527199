-- Users at five independent onboarding steps per product, with step and overall conversion.
WITH users AS (SELECT DISTINCT * FROM accounts),
steps AS (
  SELECT user_id,
    bool_or(regexp_extract(properties, '[''"]step_name[''"]\s*:\s*[''"]([^''"]*)[''"]', 1) = 'profile_setup') AS s2,
    bool_or(regexp_extract(properties, '[''"]step_name[''"]\s*:\s*[''"]([^''"]*)[''"]', 1) = 'first_message') AS s3
  FROM event_log WHERE event_name = 'onboarding_step_completed' GROUP BY user_id),
agg AS (
  SELECT u.product, count(*)::BIGINT AS step_1_signups,
    (count(*) FILTER (WHERE s.s2))::BIGINT AS step_2_profile_setup,
    (count(*) FILTER (WHERE s.s3))::BIGINT AS step_3_first_message,
    (count(*) FILTER (WHERE u.d7_retained))::BIGINT AS step_4_returned,
    (count(*) FILTER (WHERE u.segment = 'power_user' OR u.d30_retained))::BIGINT AS step_5_activated
  FROM users u LEFT JOIN steps s USING (user_id) GROUP BY u.product)
SELECT *,
  round(CAST(100.0::DOUBLE * step_2_profile_setup / NULLIF(step_1_signups, 0) AS DECIMAL(38,10)), 1)::DOUBLE AS step1_to_2_pct,
  round(CAST(100.0::DOUBLE * step_3_first_message / NULLIF(step_2_profile_setup, 0) AS DECIMAL(38,10)), 1)::DOUBLE AS step2_to_3_pct,
  round(CAST(100.0::DOUBLE * step_4_returned / NULLIF(step_3_first_message, 0) AS DECIMAL(38,10)), 1)::DOUBLE AS step3_to_4_pct,
  round(CAST(100.0::DOUBLE * step_5_activated / NULLIF(step_4_returned, 0) AS DECIMAL(38,10)), 1)::DOUBLE AS step4_to_5_pct,
  round(CAST(100.0::DOUBLE * step_5_activated / NULLIF(step_1_signups, 0) AS DECIMAL(38,10)), 1)::DOUBLE AS overall_conversion_pct
FROM agg ORDER BY overall_conversion_pct DESC, product
