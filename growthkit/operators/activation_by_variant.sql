-- Mean activation flag per arm.
WITH users AS (SELECT DISTINCT * FROM accounts)
SELECT ab_variant, round(CAST((count(*) FILTER (WHERE activated))::DOUBLE / count(*) AS DECIMAL(38,12)), 3)::DOUBLE
  AS activation_rate FROM users GROUP BY ab_variant ORDER BY ab_variant
