-- Per arm: size, conversions, rate and the minimum detectable effect at factor 2.8.
WITH users AS (SELECT DISTINCT * FROM accounts),
a AS (SELECT ab_variant, count(*)::BIGINT AS sample_size, (count(*) FILTER (WHERE activated))::BIGINT AS conversions
      FROM users GROUP BY ab_variant)
SELECT ab_variant, sample_size, conversions,
  round(CAST(100.0::DOUBLE * conversions / sample_size AS DECIMAL(38,10)), 2)::DOUBLE AS conversion_rate_pct,
  round(CAST(2.8 * sqrt((conversions::DOUBLE / sample_size) * (1 - conversions::DOUBLE / sample_size) / sample_size) * 100
        AS DECIMAL(38,10)), 2)::DOUBLE AS min_detectable_effect_pp
FROM a ORDER BY ab_variant
