-- Stored rows per table.
SELECT 'accounts' AS table_name, count(*)::BIGINT AS rows FROM accounts
UNION ALL SELECT 'user_sessions', count(*)::BIGINT FROM user_sessions
UNION ALL SELECT 'event_log', count(*)::BIGINT FROM event_log
UNION ALL SELECT 'plan_changes', count(*)::BIGINT FROM plan_changes
