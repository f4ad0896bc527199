-- Rule violations per input table over rows as stored.
WITH acc AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS repeated_rows,
               count(*) FILTER (WHERE country IS NULL) AS null_country,
               count(*) FILTER (WHERE (d30_retained AND NOT d7_retained) OR (d7_retained AND NOT activated)) AS broken
             FROM accounts),
ses AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_sessions)) AS repeated_rows,
          count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM accounts)) AS unknown_user,
          count(*) FILTER (WHERE features_used = '') AS empty_feature FROM user_sessions),
ev AS (SELECT count(*) - count(DISTINCT event_id) AS rep, count(*) FILTER (WHERE session_id = '') AS empty_sid,
         count(*) FILTER (WHERE NOT json_valid(properties) AND NOT json_valid(replace(properties, '''', '"'))) AS unreadable,
         count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM accounts)) AS unknown_user FROM event_log),
pc AS (SELECT count(*) FILTER (WHERE updated_at < mx) AS superseded,
         count(*) FILTER (WHERE churn_date < change_date) AS cbc, count(*) FILTER (WHERE revenue_usd IS NULL) AS nr
       FROM (SELECT *, max(updated_at) OVER (PARTITION BY subscription_id) AS mx FROM plan_changes))
SELECT 'accounts' AS table_name, 'repeated_rows' AS rule, repeated_rows::BIGINT AS violations FROM acc
UNION ALL SELECT 'accounts', 'null_country', null_country::BIGINT FROM acc
UNION ALL SELECT 'accounts', 'broken_flag_chain', broken::BIGINT FROM acc
UNION ALL SELECT 'user_sessions', 'repeated_rows', repeated_rows::BIGINT FROM ses
UNION ALL SELECT 'user_sessions', 'unknown_user', unknown_user::BIGINT FROM ses
UNION ALL SELECT 'user_sessions', 'empty_feature', empty_feature::BIGINT FROM ses
UNION ALL SELECT 'event_log', 'repeated_event_id', rep::BIGINT FROM ev
UNION ALL SELECT 'event_log', 'empty_session_id', empty_sid::BIGINT FROM ev
UNION ALL SELECT 'event_log', 'unreadable_properties', unreadable::BIGINT FROM ev
UNION ALL SELECT 'event_log', 'unknown_user', unknown_user::BIGINT FROM ev
UNION ALL SELECT 'plan_changes', 'superseded_versions', superseded::BIGINT FROM pc
UNION ALL SELECT 'plan_changes', 'churn_before_change', cbc::BIGINT FROM pc
UNION ALL SELECT 'plan_changes', 'null_revenue', nr::BIGINT FROM pc
