-- Users per product completing account_created, then session_started, then feature_used in time order.
WITH e AS (SELECT DISTINCT event_id, product, user_id, event_name, event_timestamp FROM event_log),
s1 AS (SELECT product, user_id, min(event_timestamp) AS t FROM e WHERE event_name = 'account_created' GROUP BY ALL),
s2 AS (SELECT e.product, e.user_id, min(e.event_timestamp) AS t FROM e JOIN s1 USING (product, user_id)
       WHERE e.event_name = 'session_started' AND e.event_timestamp >= s1.t GROUP BY ALL),
s3 AS (SELECT e.product, e.user_id, min(e.event_timestamp) AS t FROM e JOIN s2 USING (product, user_id)
       WHERE e.event_name = 'feature_used' AND e.event_timestamp >= s2.t GROUP BY ALL),
p AS (SELECT DISTINCT product FROM e),
grid AS (SELECT product, n AS step_number FROM p, (VALUES (1), (2), (3)) v(n)),
c AS (SELECT product, 1 AS step_number, count(*) AS users FROM s1 GROUP BY product
      UNION ALL SELECT product, 2, count(*) FROM s2 GROUP BY product
      UNION ALL SELECT product, 3, count(*) FROM s3 GROUP BY product)
SELECT g.product, g.step_number::INTEGER AS step_number,
  CASE g.step_number WHEN 1 THEN 'account_created' WHEN 2 THEN 'session_started' ELSE 'feature_used' END AS step_name,
  coalesce(c.users, 0)::BIGINT AS users
FROM grid g LEFT JOIN c USING (product, step_number) ORDER BY g.product, g.step_number
