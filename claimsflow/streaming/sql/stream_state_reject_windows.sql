-- uses: stream_dedupe_events
WITH spread AS (
    SELECT
        state, status,
        (event_timestamp::DATE - unnest(range(7))::INTEGER)::TIMESTAMP AS window_start
    FROM stream_dedupe_events
    LEFT JOIN (SELECT DISTINCT * FROM pharmacies) USING (pharmacy_id)
    WHERE event_timestamp IS NOT NULL
)
SELECT
    state, window_start,
    count(*) AS event_count,
    count(*) FILTER (status = 'REJECTED') AS rejected,
    rejected / event_count AS reject_rate
FROM spread
GROUP BY state, window_start
