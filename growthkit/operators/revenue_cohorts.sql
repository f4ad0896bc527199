-- Month-end live recurring revenue per signup-month cohort, product and months since signup (up to 2026-04-30).
WITH users AS (SELECT DISTINCT * FROM accounts),
subs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
                        FROM plan_changes) WHERE rn = 1),
c AS (SELECT user_id, product, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM users),
months AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2026-04-01', INTERVAL 1 MONTH)) AS DATE) AS m),
j AS (SELECT c.cohort_month, c.product, s.revenue_usd, months.m,
        least(CAST(last_day(months.m) AS DATE), DATE '2026-04-30') AS snap, s.change_date, s.churn_date
      FROM subs s JOIN c USING (user_id) JOIN months ON months.m >= CAST(date_trunc('month', s.change_date) AS DATE)),
cells AS (SELECT cohort_month, product, date_diff('month', cohort_month, m)::BIGINT AS months_since_signup,
            count(*)::BIGINT AS live_subscriptions, coalesce(sum(coalesce(revenue_usd, 0)), 0)::BIGINT AS mrr_usd
          FROM j WHERE change_date <= snap AND (churn_date IS NULL OR churn_date > snap) GROUP BY ALL),
sizes AS (SELECT cohort_month, product, count(*)::BIGINT AS cohort_users FROM c GROUP BY ALL)
SELECT cohort_month, product, months_since_signup, cohort_users, live_subscriptions, mrr_usd,
  round(CAST(mrr_usd::DOUBLE / cohort_users AS DECIMAL(38,10)), 2)::DOUBLE AS mrr_per_cohort_user
FROM cells JOIN sizes USING (cohort_month, product) ORDER BY product, cohort_month, months_since_signup
