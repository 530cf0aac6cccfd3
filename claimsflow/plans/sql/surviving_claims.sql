-- uses: ranked_claim_rows
SELECT DISTINCT * EXCLUDE (drop_name, precedence) FROM ranked_claim_rows WHERE precedence = 1
