-- Events per event date and arrival delay band, using each event's first arrival.
WITH f AS (SELECT event_id, min(received_at) AS r, arg_min(event_timestamp, received_at) AS t FROM event_log GROUP BY event_id),
d AS (SELECT CAST(t AS DATE) AS event_date, epoch_us(r - t) AS us FROM f)
SELECT event_date,
  CASE WHEN us < 60000000 THEN 'on_time' WHEN us < 3600000000 THEN 'minutes' WHEN us < 86400000000 THEN 'hours' ELSE 'days' END AS band,
  count(*)::BIGINT AS events, max(floor(us / 1000000.0))::BIGINT AS max_delay_seconds
FROM d GROUP BY ALL ORDER BY ALL
