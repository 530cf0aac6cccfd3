-- uses: parsed_messages
SELECT
    enqueued_at::DATE AS arrival_day,
    count(*) AS messages,
    count(*) - count(event) AS malformed,
    count(event) - count(event_timestamp) AS untimed,
    count(*) FILTER (enqueued_at > event_timestamp + INTERVAL 24 HOUR) AS late,
    count(*) FILTER (enqueued_at <= event_timestamp + INTERVAL 24 HOUR) AS on_time,
    floor(max(epoch_us(enqueued_at) - epoch_us(event_timestamp)) / 1e6)::BIGINT AS max_delay_seconds
FROM parsed_messages
GROUP BY arrival_day
