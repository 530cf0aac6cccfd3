-- uses: cleanse_fills
SELECT
    pharmacy_id, plan_id, reject_code,
    count(*) AS rejected_claims,
    sum(count(*)) OVER (PARTITION BY pharmacy_id, plan_id)::BIGINT AS total_claims,
    rejected_claims / total_claims AS reject_rate
FROM cleanse_fills
GROUP BY pharmacy_id, plan_id, reject_code
QUALIFY reject_code IS NOT NULL
