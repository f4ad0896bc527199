-- Events (first arrival) of users whose salted md5 share is under 0.15.
WITH e AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
                                      FROM event_log) WHERE rn = 1)
SELECT * FROM e WHERE ('0x' || substr(md5('trim:' || user_id), 1, 8))::UBIGINT / 4294967296.0 < 0.15
