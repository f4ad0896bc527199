-- Users' recurring revenue at each month's close compared with the close before, up to 2026-04-30.
WITH subs AS (SELECT * FROM plan_changes QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) = 1),
m AS (SELECT product, unnest(range(date_trunc('month', min(change_date)), TIMESTAMP '2026-05-01', INTERVAL 1 MONTH))::DATE AS month
      FROM subs GROUP BY product),
r AS (SELECT m.product, month, user_id, coalesce(sum(greatest(revenue_usd, 0)) FILTER (
          change_date <= least(last_day(month), DATE '2026-04-30')
          AND (churn_date IS NULL OR churn_date > least(last_day(month), DATE '2026-04-30'))), 0) AS now
      FROM m JOIN subs USING (product) GROUP BY ALL),
c AS (SELECT *, coalesce(lag(now) OVER own, 0) AS was, coalesce(max(now) OVER (own ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS top
      FROM r WINDOW own AS (PARTITION BY product, user_id ORDER BY month))
SELECT product, month, sum(was)::BIGINT AS opening_mrr, sum(if(was = 0 AND top = 0, now, 0))::BIGINT AS new_mrr,
  sum(if(was = 0 AND top > 0, now, 0))::BIGINT AS returning_mrr, sum(if(was > 0 AND now > was, now - was, 0))::BIGINT AS expansion_mrr,
  sum(if(now > 0 AND now < was, was - now, 0))::BIGINT AS contraction_mrr, sum(if(now = 0, was, 0))::BIGINT AS churned_mrr,
  sum(now)::BIGINT AS closing_mrr, count(*) FILTER (now > 0) AS subscribers
FROM c GROUP BY product, month
