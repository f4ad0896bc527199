-- Users per country exactly as stored.
SELECT country, count(DISTINCT user_id)::BIGINT AS users FROM accounts GROUP BY country ORDER BY users DESC, country NULLS LAST
