-- uses: stream_claim_status, surviving_claims
SELECT
    e.fill_id,
    e.status AS event_status,
    CASE WHEN c.fill_id IS NOT NULL THEN if(reject_code IS NULL, 'APPROVED', 'REJECTED') END
        AS claim_status,
    CASE
        WHEN c.fill_id IS NULL THEN 'no_claim'
        WHEN quarantine_reason IS NOT NULL THEN 'quarantined'
        ELSE if(event_status = claim_status, 'match', 'mismatch')
    END AS outcome
FROM stream_claim_status e
LEFT JOIN surviving_claims c ON c.fill_id = e.fill_id
