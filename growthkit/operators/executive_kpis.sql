-- One KPI row per product; users, active sessions and subscriptions each grouped by their own product.
WITH users AS (SELECT DISTINCT * FROM accounts),
act AS (SELECT DISTINCT * FROM user_sessions WHERE session_type = 'active'),
subs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
                        FROM plan_changes) WHERE rn = 1),
u AS (SELECT product, count(*)::BIGINT AS total_users, count(*) FILTER (WHERE activated) AS a,
        count(*) FILTER (WHERE d7_retained) AS d7, count(*) FILTER (WHERE d30_retained) AS d30,
        count(*) FILTER (WHERE segment = 'power_user') AS pw FROM users GROUP BY product),
s AS (SELECT product, avg(duration_seconds / 60.0) AS mins, avg(message_count) AS msgs FROM act GROUP BY product),
p AS (SELECT product, count(DISTINCT user_id) AS payers, sum(revenue_usd) AS mrr FROM subs GROUP BY product)
SELECT u.product, total_users,
  round(CAST(100.0::DOUBLE * a / total_users AS DECIMAL(38,10)), 1)::DOUBLE AS activation_pct,
  round(CAST(100.0::DOUBLE * d7 / total_users AS DECIMAL(38,10)), 1)::DOUBLE AS d7_retention_pct,
  round(CAST(100.0::DOUBLE * d30 / total_users AS DECIMAL(38,10)), 1)::DOUBLE AS d30_retention_pct,
  round(CAST(100.0::DOUBLE * pw / total_users AS DECIMAL(38,10)), 1)::DOUBLE AS power_user_pct,
  round(CAST(s.mins AS DECIMAL(38,10)), 1)::DOUBLE AS avg_session_mins,
  round(CAST(s.msgs AS DECIMAL(38,10)), 1)::DOUBLE AS avg_msgs_per_session,
  coalesce(round(CAST(100.0::DOUBLE * p.payers / total_users AS DECIMAL(38,10)), 2)::DOUBLE, 0.0) AS conversion_pct,
  coalesce(p.mrr, 0)::BIGINT AS mrr_usd
FROM u LEFT JOIN s USING (product) LEFT JOIN p USING (product) ORDER BY d7_retention_pct DESC, u.product
