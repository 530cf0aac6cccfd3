-- uses: dispensed_fills
WITH covered AS (
    SELECT patient_id, is_opioid, drug_class, fill_day + unnest(range(days_supply))::INTEGER AS day
    FROM dispensed_fills
    WHERE is_opioid OR drug_class = 'Benzodiazepine'
), both_held AS (
    SELECT
        patient_id, day,
        day - row_number() OVER (PARTITION BY patient_id ORDER BY day)::INTEGER AS run
    FROM covered
    GROUP BY patient_id, day
    HAVING bool_or(is_opioid) AND bool_or(drug_class = 'Benzodiazepine')
)
SELECT
    patient_id,
    sum(days)::BIGINT AS overlap_days,
    min(first_day) AS first_overlap_day,
    max(days) AS longest_overlap_days
FROM (SELECT patient_id, run, count(*) AS days, min(day) AS first_day FROM both_held GROUP BY ALL)
GROUP BY patient_id
