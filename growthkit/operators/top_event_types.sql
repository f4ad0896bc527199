-- The ten most frequent event names, events once per event_id, ties by name.
WITH c AS (SELECT event_name, count(DISTINCT event_id)::BIGINT AS events FROM event_log GROUP BY event_name)
SELECT (row_number() OVER (ORDER BY events DESC, event_name))::INTEGER AS rank, event_name, events
FROM c ORDER BY events DESC, event_name LIMIT 10
