-- Share of users returning (session_started) in each 7-day period after their first account_created event.
WITH b AS (SELECT product, user_id, CAST(min(event_timestamp) AS DATE) AS d0 FROM event_log
           WHERE event_name = 'account_created' GROUP BY ALL),
r AS (SELECT DISTINCT e.product, e.user_id, floor((CAST(e.event_timestamp AS DATE) - b.d0) / 7)::INTEGER AS period
      FROM event_log e JOIN b USING (product, user_id)
      WHERE e.event_name = 'session_started' AND CAST(e.event_timestamp AS DATE) >= b.d0),
c AS (SELECT product, count(*)::BIGINT AS cohort_users FROM b GROUP BY product),
g AS (SELECT product, period, count(*)::BIGINT AS users_returned FROM r GROUP BY ALL)
SELECT product, period, cohort_users, users_returned,
  round(CAST(100.0::DOUBLE * users_returned / cohort_users AS DECIMAL(38,10)), 1)::DOUBLE AS return_pct
FROM g JOIN c USING (product) ORDER BY product, period
