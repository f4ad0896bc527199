-- Share of active users per product who used each feature at least once.
WITH act AS (SELECT DISTINCT * FROM user_sessions WHERE session_type = 'active'),
a AS (SELECT product, count(DISTINCT user_id)::BIGINT AS active_users,
  count(DISTINCT user_id) FILTER (WHERE features_used = 'code_generation')::BIGINT AS code_gen_users,
  count(DISTINCT user_id) FILTER (WHERE features_used = 'image_input')::BIGINT AS image_input_users,
  count(DISTINCT user_id) FILTER (WHERE features_used = 'memory')::BIGINT AS memory_users,
  count(DISTINCT user_id) FILTER (WHERE features_used = 'plugins')::BIGINT AS plugins_users,
  count(DISTINCT user_id) FILTER (WHERE features_used = 'file_upload')::BIGINT AS file_upload_users,
  count(DISTINCT user_id) FILTER (WHERE features_used IS NOT NULL AND features_used <> '')::BIGINT AS any_feature_users
  FROM act GROUP BY product)
SELECT *,
  round(CAST(100.0::DOUBLE * code_gen_users / active_users AS DECIMAL(38,10)), 1)::DOUBLE AS code_gen_pct,
  round(CAST(100.0::DOUBLE * image_input_users / active_users AS DECIMAL(38,10)), 1)::DOUBLE AS image_input_pct,
  round(CAST(100.0::DOUBLE * memory_users / active_users AS DECIMAL(38,10)), 1)::DOUBLE AS memory_pct,
  round(CAST(100.0::DOUBLE * plugins_users / active_users AS DECIMAL(38,10)), 1)::DOUBLE AS plugins_pct,
  round(CAST(100.0::DOUBLE * file_upload_users / active_users AS DECIMAL(38,10)), 1)::DOUBLE AS file_upload_pct,
  round(CAST(100.0::DOUBLE * any_feature_users / active_users AS DECIMAL(38,10)), 1)::DOUBLE AS any_feature_pct
FROM a ORDER BY product
