-- uses: parsed_messages
SELECT
    field_name,
    count(*) AS messages,
    count(*) / (SELECT count(event) FROM parsed_messages) AS message_share,
    min(enqueued_at) AS first_seen,
    max(enqueued_at) AS last_seen,
    field_name IN ('event_id', 'event_type', 'fill_id', 'pharmacy_id', 'status', 'event_timestamp')
        AS declared
FROM (SELECT enqueued_at, unnest(list_distinct(json_keys(event))) AS field_name FROM parsed_messages)
GROUP BY field_name
