-- uses: dispensed_fills, refresh_drugs
WITH used AS (
    SELECT f.*, lower(trim(d.generic_name, ' ')) AS substance
    FROM dispensed_fills f
    JOIN refresh_drugs d USING (ndc)
    WHERE f.is_controlled_substance AND substance <> ''
)
SELECT
    fill_id, patient_id, substance,
    lag(fill_id) OVER earlier AS previous_fill_id,
    (fill_day - lag(fill_day) OVER earlier)::INTEGER AS days_since_previous,
    lag(days_supply) OVER earlier AS previous_days_supply,
    coalesce(prescriber_id <> lag(prescriber_id) OVER earlier, false) AS other_prescriber,
    coalesce(pharmacy_id <> lag(pharmacy_id) OVER earlier, false) AS other_pharmacy
FROM used
WINDOW earlier AS (PARTITION BY patient_id, substance ORDER BY fill_day, fill_id)
QUALIFY 4 * days_since_previous < 3 * previous_days_supply::BIGINT
