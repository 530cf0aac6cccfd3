-- uses: surviving_claims
SELECT * EXCLUDE (quarantine_reason) FROM surviving_claims WHERE quarantine_reason IS NULL
