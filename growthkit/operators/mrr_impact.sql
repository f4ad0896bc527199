-- MRR (cancelled included), ARPU, churn share, D7 among activated and the gain of a 0.015 conversion lift.
WITH users AS (SELECT DISTINCT * FROM accounts),
subs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
                        FROM plan_changes) WHERE rn = 1),
r AS (SELECT product, count(DISTINCT user_id)::BIGINT AS paying_subscribers, sum(revenue_usd)::BIGINT AS mrr_usd,
        avg(revenue_usd) AS arpu, 100.0::DOUBLE * count(churn_date) / count(*) AS churn FROM subs GROUP BY product),
u AS (SELECT product, count(*)::BIGINT AS total_users, count(*) FILTER (WHERE activated) AS act,
        count(*) FILTER (WHERE activated AND d7_retained) AS d7 FROM users GROUP BY product),
j AS (SELECT *, round(CAST(arpu AS DECIMAL(38,10)), 2)::DOUBLE AS arpu_usd FROM u JOIN r USING (product) WHERE act > 0)
SELECT product, total_users, paying_subscribers,
  round(CAST(100.0::DOUBLE * paying_subscribers / total_users AS DECIMAL(38,10)), 2)::DOUBLE AS conversion_rate_pct,
  mrr_usd, arpu_usd,
  round(CAST(churn AS DECIMAL(38,10)), 1)::DOUBLE AS subscription_churn_pct,
  round(CAST(100.0::DOUBLE * d7 / act AS DECIMAL(38,10)), 1)::DOUBLE AS current_d7_ret_pct,
  round(CAST(total_users * (paying_subscribers::DOUBLE / total_users + 0.015) * arpu_usd - mrr_usd AS DECIMAL(38,10)), 0)::DOUBLE
    AS incremental_mrr_from_5pp_d7_lift
FROM j ORDER BY mrr_usd DESC, product
