-- Share of each product's users with each flag, to 3 decimals.
WITH users AS (SELECT DISTINCT * FROM accounts)
SELECT product,
  round(CAST((count(*) FILTER (WHERE activated))::DOUBLE / count(*) AS DECIMAL(38,12)), 3)::DOUBLE AS activation_rate,
  round(CAST((count(*) FILTER (WHERE d7_retained))::DOUBLE / count(*) AS DECIMAL(38,12)), 3)::DOUBLE AS d7_rate,
  round(CAST((count(*) FILTER (WHERE d30_retained))::DOUBLE / count(*) AS DECIMAL(38,12)), 3)::DOUBLE AS d30_rate
FROM users GROUP BY product ORDER BY product
