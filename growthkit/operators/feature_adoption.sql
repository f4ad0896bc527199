-- Feature-use session counts per product over distinct active sessions, with sessions-over-users share.
WITH act AS (SELECT DISTINCT * FROM user_sessions WHERE session_type = 'active'),
a AS (SELECT product, count(DISTINCT user_id)::BIGINT AS active_users,
  (count(*) FILTER (WHERE features_used = 'code_generation'))::BIGINT AS uses_code_gen,
  (count(*) FILTER (WHERE features_used = 'image_input'))::BIGINT AS uses_image_input,
  (count(*) FILTER (WHERE features_used = 'memory'))::BIGINT AS uses_memory,
  (count(*) FILTER (WHERE features_used = 'plugins'))::BIGINT AS uses_plugins,
  (count(*) FILTER (WHERE features_used = 'file_upload'))::BIGINT AS uses_file_upload,
  (count(*) FILTER (WHERE features_used IS NOT NULL AND features_used <> ''))::BIGINT AS uses_any_feature
  FROM act GROUP BY product)
SELECT *, round(CAST(100.0::DOUBLE * uses_any_feature / active_users AS DECIMAL(38,10)), 1)::DOUBLE AS feature_adoption_pct
FROM a ORDER BY feature_adoption_pct DESC, product
