-- Share of activated users returning in six inclusive day windows after their first active session day.
WITH users AS (SELECT DISTINCT * FROM accounts),
days AS (SELECT DISTINCT user_id, session_date FROM user_sessions WHERE session_type = 'active'),
first_day AS (SELECT user_id, min(session_date) AS d0 FROM days GROUP BY user_id),
offs AS (SELECT d.user_id, d.session_date - f.d0 AS o FROM days d JOIN first_day f USING (user_id)),
flags AS (
  SELECT user_id,
    bool_or(o BETWEEN 1 AND 2) AS r1, bool_or(o BETWEEN 2 AND 4) AS r3, bool_or(o BETWEEN 6 AND 8) AS r7,
    bool_or(o BETWEEN 13 AND 15) AS r14, bool_or(o BETWEEN 20 AND 22) AS r21, bool_or(o BETWEEN 28 AND 31) AS r30
  FROM offs GROUP BY user_id),
agg AS (
  SELECT u.product, count(*)::BIGINT AS cohort_size,
    (count(*) FILTER (WHERE f.r1))::BIGINT AS returned_d1, (count(*) FILTER (WHERE f.r3))::BIGINT AS returned_d3,
    (count(*) FILTER (WHERE f.r7))::BIGINT AS returned_d7, (count(*) FILTER (WHERE f.r14))::BIGINT AS returned_d14,
    (count(*) FILTER (WHERE f.r21))::BIGINT AS returned_d21, (count(*) FILTER (WHERE f.r30))::BIGINT AS returned_d30
  FROM users u LEFT JOIN flags f USING (user_id) WHERE u.activated GROUP BY u.product)
SELECT product, cohort_size, returned_d1, returned_d3, returned_d7, returned_d14, returned_d21, returned_d30,
  round(CAST(100.0::DOUBLE * returned_d1 / cohort_size AS DECIMAL(38,10)), 1)::DOUBLE AS d1_retention_pct,
  round(CAST(100.0::DOUBLE * returned_d3 / cohort_size AS DECIMAL(38,10)), 1)::DOUBLE AS d3_retention_pct,
  round(CAST(100.0::DOUBLE * returned_d7 / cohort_size AS DECIMAL(38,10)), 1)::DOUBLE AS d7_retention_pct,
  round(CAST(100.0::DOUBLE * returned_d14 / cohort_size AS DECIMAL(38,10)), 1)::DOUBLE AS d14_retention_pct,
  round(CAST(100.0::DOUBLE * returned_d21 / cohort_size AS DECIMAL(38,10)), 1)::DOUBLE AS d21_retention_pct,
  round(CAST(100.0::DOUBLE * returned_d30 / cohort_size AS DECIMAL(38,10)), 1)::DOUBLE AS d30_retention_pct
FROM agg ORDER BY d7_retention_pct DESC, product
