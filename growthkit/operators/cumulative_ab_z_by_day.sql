-- The activation z-test over all users signed up by each signup date.
WITH users AS (SELECT DISTINCT * FROM accounts),
d AS (SELECT signup_date,
        count(*) FILTER (WHERE ab_variant = 'control') AS dnc,
        count(*) FILTER (WHERE ab_variant = 'control' AND activated) AS dxc,
        count(*) FILTER (WHERE ab_variant = 'treatment') AS dnt,
        count(*) FILTER (WHERE ab_variant = 'treatment' AND activated) AS dxt
      FROM users GROUP BY signup_date),
c AS (SELECT signup_date,
        sum(dnc) OVER w AS nc, sum(dxc) OVER w AS xc, sum(dnt) OVER w AS nt, sum(dxt) OVER w AS xt
      FROM d WINDOW w AS (ORDER BY signup_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT *,
        round(CAST(xc::DOUBLE / NULLIF(nc, 0) AS DECIMAL(38,12)), 4)::DOUBLE AS pc,
        round(CAST(xt::DOUBLE / NULLIF(nt, 0) AS DECIMAL(38,12)), 4)::DOUBLE AS pt FROM c),
z AS (SELECT *, (pc * nc + pt * nt) / NULLIF(nc + nt, 0) AS pool FROM p),
zz AS (SELECT *, CASE WHEN nc > 0 AND nt > 0 AND pool > 0 AND pool < 1
                      THEN (pt - pc) / sqrt(pool * (1 - pool) * (1.0 / nc + 1.0 / nt)) END AS zv FROM z)
SELECT signup_date, nc::BIGINT AS n_control, nt::BIGINT AS n_treatment,
  round(CAST(100 * pc AS DECIMAL(38,10)), 2)::DOUBLE AS control_activation_pct,
  round(CAST(100 * pt AS DECIMAL(38,10)), 2)::DOUBLE AS treatment_activation_pct,
  round(CAST(zv AS DECIMAL(38,10)), 3)::DOUBLE AS z_score,
  coalesce(abs(zv) > 1.96, false) AS significant_95
FROM zz ORDER BY signup_date
