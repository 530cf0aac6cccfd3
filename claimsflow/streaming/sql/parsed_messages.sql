-- Every message, with its body as `event` if that is a JSON object.
WITH checked AS (
    SELECT
        message_id, enqueued_at::TIMESTAMP AS enqueued_at,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS event
    FROM pos_messages
)
SELECT
    *,
    event ->> 'event_id' AS event_id,
    event ->> 'event_type' AS event_type,
    event ->> 'fill_id' AS fill_id,
    event ->> 'pharmacy_id' AS pharmacy_id,
    event ->> 'status' AS status,
    CASE WHEN regexp_full_match(event ->> 'event_timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
        THEN try_strptime(event ->> 'event_timestamp', '%Y-%m-%dT%H:%M:%S')
    END AS event_timestamp
FROM checked
