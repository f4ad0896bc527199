-- ARPU divided by the share of subscriptions ever cancelled, per user product and segment.
WITH users AS (SELECT DISTINCT * FROM accounts),
subs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
                        FROM plan_changes) WHERE rn = 1),
g AS (SELECT u.product, u.segment, count(DISTINCT s.user_id)::BIGINT AS subscribers, avg(s.revenue_usd) AS arpu,
        count(s.churn_date)::DOUBLE / count(*) AS churn
      FROM subs s JOIN users u USING (user_id) GROUP BY u.product, u.segment)
SELECT product, segment, subscribers, round(CAST(arpu AS DECIMAL(38,10)), 2)::DOUBLE AS arpu_usd,
  round(CAST(100 * churn AS DECIMAL(38,10)), 1)::DOUBLE AS monthly_churn_pct,
  round(CAST(arpu / churn AS DECIMAL(38,10)), 0)::DOUBLE AS estimated_ltv_usd
FROM g WHERE churn > 0 ORDER BY estimated_ltv_usd DESC, product, segment
