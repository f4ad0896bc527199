-- Rates per country over users joined to their subscriptions, with ranks by volume and by D7 share.
WITH users AS (SELECT DISTINCT * FROM accounts),
subs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
                        FROM plan_changes) WHERE rn = 1),
j AS (SELECT u.*, s.subscription_id FROM users u LEFT JOIN subs s USING (user_id)),
g AS (SELECT country, count(DISTINCT user_id)::BIGINT AS total_users, count(*) FILTER (WHERE activated) AS a,
        count(*) FILTER (WHERE d7_retained) AS d7, count(*) FILTER (WHERE d30_retained) AS d30,
        count(DISTINCT subscription_id) AS subs FROM j GROUP BY country)
SELECT country, total_users,
  round(CAST(100.0::DOUBLE * a / total_users AS DECIMAL(38,10)), 1)::DOUBLE AS activation_pct,
  round(CAST(100.0::DOUBLE * d7 / total_users AS DECIMAL(38,10)), 1)::DOUBLE AS d7_retention_pct,
  round(CAST(100.0::DOUBLE * d30 / total_users AS DECIMAL(38,10)), 1)::DOUBLE AS d30_retention_pct,
  round(CAST(100.0::DOUBLE * subs / total_users AS DECIMAL(38,10)), 2)::DOUBLE AS conversion_pct,
  (rank() OVER (ORDER BY total_users DESC))::INTEGER AS rank_by_volume,
  (rank() OVER (ORDER BY d7::DOUBLE / total_users DESC))::INTEGER AS rank_by_retention
FROM g ORDER BY total_users DESC, country NULLS LAST
