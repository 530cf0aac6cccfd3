-- uses: build_fact, star_join, refresh_drugs
WITH fills AS (
    SELECT s.*, f.drug_class, f.is_opioid, f.is_generic, d.dea_schedule
    FROM star_join s
    JOIN build_fact f USING (fill_id)
    LEFT JOIN refresh_drugs d ON d.ndc = f.ndc
), asked AS (
    SELECT 'class' AS request, drug_class AS slice_value, * FROM fills WHERE year = 2025
    UNION ALL
    SELECT 'payer', payer, * FROM fills WHERE year = 2025 AND month = 12 AND pharmacy_channel = 'mail'
    UNION ALL
    SELECT 'specialty', prescriber_specialty, * FROM fills
    WHERE dea_schedule = 'II' AND patient_gender = 'F'
    UNION ALL
    SELECT 'total', NULL, fills.* FROM (SELECT 1) LEFT JOIN fills ON true
)
SELECT
    request, slice_value,
    count(fill_id) AS total_fills,
    sum(plan_paid_amount)::DECIMAL(20, 2) AS total_plan_paid,
    count(*) FILTER (is_opioid) AS opioid_fills,
    count(*) FILTER (is_generic) / nullif(count(fill_id), 0) AS generic_dispensing_rate
FROM asked
GROUP BY request, slice_value
