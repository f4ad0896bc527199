-- Newest subscription versions per product.
WITH subs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
                             FROM plan_changes) WHERE rn = 1)
SELECT product, count(*)::BIGINT AS subscriptions FROM subs GROUP BY product ORDER BY product
