-- Active sessions per product.
SELECT product, count(DISTINCT session_id)::BIGINT AS active_sessions FROM user_sessions
WHERE session_type = 'active' GROUP BY product ORDER BY product
