-- Each adopter against the share of retained users among the non-adopters alike, user by user.
WITH users AS (SELECT DISTINCT * FROM accounts),
early AS (
    SELECT u.user_id, s.features_used
    FROM (SELECT DISTINCT * FROM user_sessions WHERE session_type = 'active') s
    JOIN users u ON u.user_id = s.user_id
    WHERE date_diff('day', u.signup_date, s.session_date) BETWEEN 0 AND 6
),
features(feature) AS (VALUES ('code_generation'), ('image_input'), ('memory'), ('plugins'), ('file_upload'), ('any')),
people AS (
    SELECT f.feature, u.product, u.segment, u.plan_type, u.platform, u.d30_retained::INT AS stayed, count(*) AS sessions,
           coalesce(bool_or(CASE WHEN f.feature = 'any' THEN e.features_used <> '' ELSE e.features_used = f.feature END), false) AS adopted
    FROM early e JOIN users u ON u.user_id = e.user_id CROSS JOIN features f
    GROUP BY f.feature, u.user_id, u.product, u.segment, u.plan_type, u.platform, u.d30_retained
),
compared AS (
    SELECT *, avg(stayed) FILTER (NOT adopted) OVER (PARTITION BY feature, product, segment, plan_type, platform, sessions) AS alike
    FROM people
)
SELECT feature, count(*) FILTER (adopted) AS adopters, count(alike) FILTER (adopted) AS matched_adopters,
       100 * (avg(stayed) FILTER (adopted) - avg(stayed) FILTER (NOT adopted)) AS raw_difference_pp,
       100 * avg(stayed - alike) FILTER (adopted) AS adjusted_difference_pp
FROM compared GROUP BY feature
