-- Upgrades from the free plan and their revenue by product and days from signup to upgrade.
WITH users AS (SELECT DISTINCT * FROM accounts),
subs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
                        FROM plan_changes) WHERE rn = 1),
j AS (SELECT s.product, s.change_date - u.signup_date AS days, s.revenue_usd
      FROM subs s JOIN users u USING (user_id) WHERE s.from_plan = 'free'),
b AS (SELECT *, CASE WHEN days <= 3 THEN '0-3 days' WHEN days <= 7 THEN '4-7 days' WHEN days <= 14 THEN '8-14 days'
                     ELSE '15+ days' END AS upgrade_window FROM j)
SELECT product, upgrade_window, count(*)::BIGINT AS upgrades,
  round(CAST(avg(days) AS DECIMAL(38,10)), 1)::DOUBLE AS avg_days_to_upgrade,
  round(CAST(avg(revenue_usd) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_revenue_usd,
  sum(revenue_usd)::BIGINT AS total_revenue_usd
FROM b GROUP BY product, upgrade_window
ORDER BY product, CASE upgrade_window WHEN '0-3 days' THEN 1 WHEN '4-7 days' THEN 2 WHEN '8-14 days' THEN 3 ELSE 4 END
