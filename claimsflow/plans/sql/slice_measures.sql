-- uses: build_fact, star_join
SELECT
    patient_state, prescriber_specialty, plan_type,
    count(*) AS total_fills,
    sum(f.plan_paid_amount)::DECIMAL(20, 2) AS total_plan_paid,
    count(*) FILTER (is_opioid) AS opioid_fills,
    count(*) FILTER (is_generic) / count(*) AS generic_dispensing_rate
FROM star_join s
JOIN build_fact f USING (fill_id)
WHERE s.year = 2025 AND pharmacy_channel = 'retail'
GROUP BY ALL
