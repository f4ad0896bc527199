-- D7 and D30 retention of users who ever used a feature versus those who never did, per product.
WITH users AS (SELECT DISTINCT * FROM accounts),
f AS (SELECT user_id, bool_or(features_used IS NOT NULL AND features_used <> '') AS anyf,
        bool_or(features_used = 'code_generation') AS cg, bool_or(features_used = 'memory') AS mem
      FROM user_sessions WHERE session_type = 'active' GROUP BY user_id),
j AS (SELECT u.product, u.d7_retained AS d7, u.d30_retained AS d30, f.anyf, f.cg, f.mem FROM users u JOIN f USING (user_id))
SELECT product,
  round(CAST(100.0::DOUBLE * count(*) FILTER (WHERE anyf AND d7) / NULLIF(count(*) FILTER (WHERE anyf), 0) AS DECIMAL(38,10)), 1)::DOUBLE AS d7_ret_with_any_feature,
  round(CAST(100.0::DOUBLE * count(*) FILTER (WHERE NOT anyf AND d7) / NULLIF(count(*) FILTER (WHERE NOT anyf), 0) AS DECIMAL(38,10)), 1)::DOUBLE AS d7_ret_without_feature,
  round(CAST(100.0::DOUBLE * count(*) FILTER (WHERE anyf AND d30) / NULLIF(count(*) FILTER (WHERE anyf), 0) AS DECIMAL(38,10)), 1)::DOUBLE AS d30_ret_with_any_feature,
  round(CAST(100.0::DOUBLE * count(*) FILTER (WHERE NOT anyf AND d30) / NULLIF(count(*) FILTER (WHERE NOT anyf), 0) AS DECIMAL(38,10)), 1)::DOUBLE AS d30_ret_without_feature,
  round(CAST(100.0::DOUBLE * count(*) FILTER (WHERE cg AND d30) / NULLIF(count(*) FILTER (WHERE cg), 0) AS DECIMAL(38,10)), 1)::DOUBLE AS d30_ret_code_gen_users,
  round(CAST(100.0::DOUBLE * count(*) FILTER (WHERE mem AND d30) / NULLIF(count(*) FILTER (WHERE mem), 0) AS DECIMAL(38,10)), 1)::DOUBLE AS d30_ret_memory_users
FROM j GROUP BY product ORDER BY d30_ret_with_any_feature DESC NULLS LAST, product
