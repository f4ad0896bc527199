-- Users' outcomes from logged activity: a message within 24 hours, active sessions on days 6-8 and 28-31.
WITH users AS (SELECT DISTINCT user_id, signup_date FROM accounts),
u AS (SELECT user_id, coalesce((SELECT min(event_timestamp) FROM event_log e WHERE e.user_id = users.user_id
        AND event_name = 'account_created'), signup_date::TIMESTAMP) AS signed_up_at,
      (SELECT min(session_date) FROM user_sessions s WHERE s.user_id = users.user_id AND session_type = 'active') AS day0
      FROM users),
r AS (SELECT u.*,
        EXISTS (SELECT 1 FROM event_log e WHERE e.user_id = u.user_id AND event_name = 'message_sent'
                AND event_timestamp <= signed_up_at + INTERVAL 24 HOUR) AS activated,
        EXISTS (SELECT 1 FROM user_sessions s WHERE s.user_id = u.user_id AND session_type = 'active'
                AND session_date - day0 BETWEEN 6 AND 8) AS on7,
        EXISTS (SELECT 1 FROM user_sessions s WHERE s.user_id = u.user_id AND session_type = 'active'
                AND session_date - day0 BETWEEN 28 AND 31) AS on30
      FROM u),
f AS (SELECT *, CASE WHEN on7 THEN true WHEN day0 + 8 > DATE '2026-04-30' THEN NULL ELSE false END AS r7,
        CASE WHEN on30 THEN true WHEN day0 + 31 > DATE '2026-04-30' THEN NULL ELSE false END AS r30 FROM r)
SELECT user_id, signed_up_at, day0 AS first_active_date, activated, activated AND r7 AS d7_retained,
  activated AND r7 AND r30 AS d30_retained
FROM f
