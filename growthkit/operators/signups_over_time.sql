-- Signups per product and day.
WITH users AS (SELECT DISTINCT * FROM accounts)
SELECT product, signup_date AS period_start, count(*)::BIGINT AS signups FROM users GROUP BY ALL ORDER BY ALL
