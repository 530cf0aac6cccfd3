-- uses: build_fact
SELECT
    patient_id,
    count(*) AS opioid_fills,
    count(DISTINCT prescriber_id) AS prescriber_count,
    count(DISTINCT pharmacy_id) AS pharmacy_count,
    prescriber_count >= 2 OR pharmacy_count >= 2 AS flagged
FROM build_fact
WHERE is_opioid AND patient_id IS NOT NULL
GROUP BY patient_id
