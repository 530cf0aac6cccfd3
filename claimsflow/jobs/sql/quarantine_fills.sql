-- uses: surviving_claims
SELECT * FROM surviving_claims WHERE quarantine_reason IS NOT NULL
