-- Users assigned to ab_variant categories by salted md5 against normalised cumulative weights.
WITH w AS (SELECT DISTINCT position, value, weight FROM category_weights WHERE dimension = 'ab_variant'),
c AS (SELECT value, weight, sum(weight) OVER (ORDER BY position, value ROWS UNBOUNDED PRECEDING) AS run FROM w),
n AS (SELECT value, weight, run / max(run) OVER () AS cum FROM c),
u AS (SELECT DISTINCT user_id, ('0x' || substr(md5('ab:' || user_id), 1, 8))::UBIGINT / 4294967296.0 AS x FROM accounts)
SELECT u.user_id, arg_min(n.value, n.cum) AS assigned_value
FROM u JOIN n ON n.cum > u.x AND n.weight > 0 GROUP BY u.user_id
