-- feature_used events and users per product and feature name.
WITH ev AS (SELECT DISTINCT event_id, product, user_id,
  CASE WHEN regexp_matches(properties, '[''"]feature_name[''"]\s*:')
       THEN regexp_extract(properties, '[''"]feature_name[''"]\s*:\s*[''"]([^''"]*)[''"]', 1) END AS feature_name
  FROM event_log WHERE event_name = 'feature_used')
SELECT product, feature_name, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM ev GROUP BY product, feature_name ORDER BY product, feature_name
