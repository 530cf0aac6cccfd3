-- uses: stream_dedupe_events, raw_claim_rows
SELECT event_id, fill_id, pharmacy_id, event_timestamp
FROM stream_dedupe_events e
WHERE status = 'APPROVED' AND fill_id IS NOT NULL AND event_timestamp IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM raw_claim_rows r
    WHERE r.fill_id = e.fill_id
        AND read_ingested_at BETWEEN event_timestamp AND event_timestamp + INTERVAL 26 HOUR
)
