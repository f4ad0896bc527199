-- Whole minutes from midnight of the signup date to the first message step, with exact discrete percentiles.
WITH users AS (SELECT DISTINCT * FROM accounts),
per_user AS (
  SELECT user_id,
    min(event_timestamp) FILTER (WHERE event_name = 'onboarding_step_completed'
      AND regexp_extract(properties, '[''"]step_name[''"]\s*:\s*[''"]([^''"]*)[''"]', 1) = 'first_message') AS fm
  FROM event_log GROUP BY user_id),
m AS (
  SELECT u.product, u.ab_variant,
    floor(epoch_us(p.fm - CAST(u.signup_date AS TIMESTAMP)) / 60000000.0)::BIGINT AS minutes
  FROM users u JOIN per_user p USING (user_id) WHERE u.activated)
SELECT product, ab_variant, count(*)::BIGINT AS activated_users,
  round(CAST(avg(minutes) AS DECIMAL(38,10)), 1)::DOUBLE AS avg_minutes,
  round(CAST(quantile_disc(minutes, 0.5) AS DECIMAL(38,10)), 1)::DOUBLE AS median_minutes,
  round(CAST(quantile_disc(minutes, 0.75) AS DECIMAL(38,10)), 1)::DOUBLE AS p75_minutes,
  (count(*) FILTER (WHERE minutes <= 5))::BIGINT AS activated_within_5min,
  (count(*) FILTER (WHERE minutes <= 10))::BIGINT AS activated_within_10min,
  (count(*) FILTER (WHERE minutes > 30))::BIGINT AS activated_after_30min
FROM m GROUP BY product, ab_variant ORDER BY product, ab_variant
