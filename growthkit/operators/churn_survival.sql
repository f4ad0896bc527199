-- Kaplan-Meier survival by days from signup to the last active date; 30 idle days on 2026-04-30 are churn.
WITH l AS (SELECT u.product, u.segment, greatest(max(session_date) - signup_date, 0)::BIGINT AS lifetime,
             DATE '2026-04-30' - max(session_date) >= 30 AS gone
           FROM (SELECT DISTINCT user_id, product, segment, signup_date FROM accounts) u
           JOIN user_sessions s USING (user_id) WHERE session_type = 'active'
           GROUP BY u.user_id, u.product, u.segment, signup_date),
d AS (SELECT DISTINCT product, segment, lifetime AS day FROM l WHERE gone),
c AS (SELECT d.*, count(*) AS at_risk, count(*) FILTER (gone AND lifetime = day) AS churned
      FROM d JOIN l ON l.product = d.product AND l.segment = d.segment AND lifetime >= day GROUP BY ALL)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY c.product, segment ORDER BY day) AS survival FROM c
