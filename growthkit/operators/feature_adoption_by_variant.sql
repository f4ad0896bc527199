-- Share of each arm's active users who used each feature at least once.
WITH users AS (SELECT DISTINCT * FROM accounts),
f AS (SELECT user_id,
        bool_or(features_used = 'code_generation') AS cg, bool_or(features_used = 'image_input') AS ii,
        bool_or(features_used = 'memory') AS me, bool_or(features_used = 'plugins') AS pl,
        bool_or(features_used = 'file_upload') AS fu, bool_or(features_used IS NOT NULL AND features_used <> '') AS an
      FROM user_sessions WHERE session_type = 'active' GROUP BY user_id),
g AS (SELECT u.ab_variant, count(*)::BIGINT AS active_users,
        (count(*) FILTER (WHERE cg))::BIGINT AS code_gen_users, (count(*) FILTER (WHERE ii))::BIGINT AS image_input_users,
        (count(*) FILTER (WHERE me))::BIGINT AS memory_users, (count(*) FILTER (WHERE pl))::BIGINT AS plugins_users,
        (count(*) FILTER (WHERE fu))::BIGINT AS file_upload_users, (count(*) FILTER (WHERE an))::BIGINT AS any_feature_users
      FROM users u JOIN f USING (user_id) GROUP BY u.ab_variant)
SELECT *,
  round(CAST(100.0::DOUBLE * code_gen_users / active_users AS DECIMAL(38,10)), 1)::DOUBLE AS code_gen_pct,
  round(CAST(100.0::DOUBLE * image_input_users / active_users AS DECIMAL(38,10)), 1)::DOUBLE AS image_input_pct,
  round(CAST(100.0::DOUBLE * memory_users / active_users AS DECIMAL(38,10)), 1)::DOUBLE AS memory_pct,
  round(CAST(100.0::DOUBLE * plugins_users / active_users AS DECIMAL(38,10)), 1)::DOUBLE AS plugins_pct,
  round(CAST(100.0::DOUBLE * file_upload_users / active_users AS DECIMAL(38,10)), 1)::DOUBLE AS file_upload_pct,
  round(CAST(100.0::DOUBLE * any_feature_users / active_users AS DECIMAL(38,10)), 1)::DOUBLE AS any_feature_pct
FROM g ORDER BY ab_variant
