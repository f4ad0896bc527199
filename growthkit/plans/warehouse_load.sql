-- Empty text counts as missing, since a CSV file can't tell the two apart.
WITH cells AS (
    SELECT 'accounts' AS table_name, * FROM (UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM accounts) ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL
    SELECT 'user_sessions', * FROM (UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM user_sessions) ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL
    SELECT 'event_log', * FROM (UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM event_log) ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL
    SELECT 'plan_changes', * FROM (UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM plan_changes) ON COLUMNS(*) INTO NAME column_name VALUE v)
)
SELECT table_name, column_name, count(*) AS rows, count(nullif(v, '')) AS filled, count(DISTINCT nullif(v, '')) AS distinct_values,
       CASE WHEN column_name NOT IN ('signup_date', 'activated', 'd7_retained', 'd30_retained', 'session_date', 'session_start',
                                     'duration_seconds', 'message_count', 'days_since_signup', 'event_timestamp', 'received_at',
                                     'change_date', 'revenue_usd', 'churn_date', 'updated_at')
            THEN coalesce(sum(length(v)), 0)::BIGINT END AS characters
FROM cells GROUP BY table_name, column_name
