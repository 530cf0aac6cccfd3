-- uses: build_fact
WITH used AS (
    SELECT *, fill_date_parsed::DATE AS fill_day FROM build_fact WHERE is_opioid
)
SELECT
    days.patient_id, days.fill_day,
    count(*) AS opioid_fills,
    count(DISTINCT prescriber_id) AS prescriber_count,
    count(DISTINCT pharmacy_id) AS pharmacy_count,
    prescriber_count >= 2 OR pharmacy_count >= 2 AS flagged
FROM (SELECT DISTINCT patient_id, fill_day FROM used) days
JOIN used ON used.patient_id = days.patient_id AND days.fill_day - used.fill_day BETWEEN 0 AND 89
GROUP BY days.patient_id, days.fill_day
