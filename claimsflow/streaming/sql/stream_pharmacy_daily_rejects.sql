-- uses: stream_dedupe_events
SELECT
    pharmacy_id,
    event_timestamp::DATE AS event_day,
    count(*) AS event_count,
    count(*) FILTER (status = 'APPROVED') AS approved,
    count(*) FILTER (status = 'REJECTED') AS rejected,
    rejected / event_count AS reject_rate
FROM stream_dedupe_events
WHERE event_timestamp IS NOT NULL
GROUP BY pharmacy_id, event_day
