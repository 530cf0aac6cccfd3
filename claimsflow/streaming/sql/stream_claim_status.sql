-- uses: stream_dedupe_events
WITH decided AS (
    SELECT
        *,
        min(event_timestamp) FILTER (status = 'REJECTED') OVER (PARTITION BY fill_id) AS refused_at
    FROM stream_dedupe_events
    WHERE fill_id IS NOT NULL AND event_timestamp IS NOT NULL AND status IN ('APPROVED', 'REJECTED')
)
SELECT
    fill_id,
    last(decided.status ORDER BY event_timestamp, message_id) AS status,
    max(event_timestamp) AS decided_at,
    count(*) AS attempts,
    count(*) FILTER (decided.status = 'REJECTED') AS rejections,
    min(date_diff('second', refused_at, event_timestamp))
        FILTER (decided.status = 'APPROVED' AND event_timestamp >= refused_at) AS seconds_to_approval
FROM decided
GROUP BY fill_id
