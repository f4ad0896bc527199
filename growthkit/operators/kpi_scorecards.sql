-- One row of headline user counts.
WITH users AS (SELECT DISTINCT * FROM accounts)
SELECT count(*)::BIGINT AS total_users, (count(*) FILTER (WHERE activated))::BIGINT AS activated_users,
  (count(*) FILTER (WHERE d7_retained))::BIGINT AS d7_retained_users,
  (count(*) FILTER (WHERE d30_retained))::BIGINT AS d30_retained_users
FROM users
