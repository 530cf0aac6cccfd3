-- uses: stream_events_to_bronze
SELECT * EXCLUDE (message_id, enqueued_at), message_id, enqueued_at
FROM stream_events_to_bronze
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY enqueued_at, message_id) = 1
