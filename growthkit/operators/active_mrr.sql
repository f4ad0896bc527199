-- Revenue from subscriptions started by, and not cancelled by, 2026-04-30.
WITH subs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
                             FROM plan_changes) WHERE rn = 1)
SELECT product, count(*)::BIGINT AS live_subscriptions, coalesce(sum(coalesce(revenue_usd, 0)), 0)::BIGINT AS mrr_usd
FROM subs WHERE change_date <= DATE '2026-04-30' AND (churn_date IS NULL OR churn_date > DATE '2026-04-30')
GROUP BY product ORDER BY product
