-- D7 retention share per segment.
WITH users AS (SELECT DISTINCT * FROM accounts),
g AS (SELECT segment, count(*)::BIGINT AS users, (count(*) FILTER (WHERE d7_retained))::BIGINT AS d7_retained_users
      FROM users GROUP BY segment)
SELECT *, round(CAST(100.0::DOUBLE * d7_retained_users / users AS DECIMAL(38,10)), 1)::DOUBLE AS d7_retention_pct
FROM g ORDER BY segment
