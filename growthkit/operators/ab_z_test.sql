-- Pooled two-proportion z-test of activation between control and treatment, rates rounded to 4 decimals first.
WITH users AS (SELECT DISTINCT * FROM accounts),
a AS (SELECT
  (count(*) FILTER (WHERE ab_variant = 'control'))::BIGINT AS nc,
  (count(*) FILTER (WHERE ab_variant = 'treatment'))::BIGINT AS nt,
  round(CAST((count(*) FILTER (WHERE ab_variant = 'control' AND activated))::DOUBLE
        / NULLIF(count(*) FILTER (WHERE ab_variant = 'control'), 0) AS DECIMAL(38,12)), 4)::DOUBLE AS pc,
  round(CAST((count(*) FILTER (WHERE ab_variant = 'treatment' AND activated))::DOUBLE
        / NULLIF(count(*) FILTER (WHERE ab_variant = 'treatment'), 0) AS DECIMAL(38,12)), 4)::DOUBLE AS pt
  FROM users),
z AS (SELECT NULLIF(nc, 0) AS nc, NULLIF(nt, 0) AS nt, pc, pt,
  (pt - pc) / NULLIF(sqrt(((pc * nc + pt * nt) / (nc + nt)) * (1 - (pc * nc + pt * nt) / (nc + nt)) * (1.0 / nc + 1.0 / nt)), 0) AS z
  FROM a)
SELECT nc AS n_control, nt AS n_treatment,
  round(CAST(100 * pc AS DECIMAL(38,10)), 2)::DOUBLE AS control_activation_pct,
  round(CAST(100 * pt AS DECIMAL(38,10)), 2)::DOUBLE AS treatment_activation_pct,
  round(CAST(100 * (pt - pc) AS DECIMAL(38,10)), 2)::DOUBLE AS absolute_lift_pp,
  round(CAST(100 * (pt - pc) / NULLIF(pc, 0) AS DECIMAL(38,10)), 2)::DOUBLE AS relative_lift_pct,
  round(CAST(z AS DECIMAL(38,10)), 3)::DOUBLE AS z_score,
  CASE WHEN abs(z) > 1.96 THEN 'SIGNIFICANT ✓' ELSE 'NOT SIGNIFICANT ✗' END AS significance_at_95pct,
  CASE WHEN abs(z) > 2.576 THEN 'SIGNIFICANT ✓' ELSE 'NOT SIGNIFICANT ✗' END AS significance_at_99pct
FROM z
