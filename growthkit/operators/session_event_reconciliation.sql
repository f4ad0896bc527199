-- Logged versus expected messages and start/end events per active session, plus one row for orphan events.
WITH s AS (SELECT DISTINCT session_id, message_count AS expected_messages FROM user_sessions WHERE session_type = 'active'),
e AS (SELECT DISTINCT event_id, session_id, event_name FROM event_log WHERE session_id IS NOT NULL AND session_id <> ''),
g AS (SELECT session_id, count(*) FILTER (WHERE event_name = 'message_sent') AS msgs,
        bool_or(event_name = 'session_started') AS st, bool_or(event_name = 'session_ended') AS en, count(*) AS alln
      FROM e GROUP BY session_id),
m AS (SELECT s.session_id, s.expected_messages::BIGINT AS expected_messages, coalesce(g.msgs, 0)::BIGINT AS logged_messages,
        coalesce(g.st, false) AS has_start, coalesce(g.en, false) AS has_end FROM s LEFT JOIN g USING (session_id)),
o AS (SELECT sum(alln)::BIGINT AS n FROM g WHERE session_id NOT IN (SELECT session_id FROM s))
SELECT *, logged_messages = expected_messages AND has_start AND has_end AS matches FROM m
UNION ALL
SELECT NULL, NULL, n, NULL, NULL, NULL FROM o WHERE n IS NOT NULL
