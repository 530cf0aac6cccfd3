-- uses: dispensed_fills
SELECT
    fill_id, patient_id, drug_class, fill_day,
    lag(fill_day) OVER earlier AS previous_fill_day,
    lag(days_supply) OVER earlier AS previous_days_supply,
    (fill_day - previous_fill_day - previous_days_supply)::INTEGER AS gap_days
FROM dispensed_fills
WHERE drug_class = 'Statin' OR drug_class LIKE 'Antidiabetic%'
WINDOW earlier AS (PARTITION BY patient_id, drug_class ORDER BY fill_day, fill_id)
