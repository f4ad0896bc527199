-- Users per product.
SELECT product, count(DISTINCT user_id)::BIGINT AS users FROM accounts GROUP BY product ORDER BY product
