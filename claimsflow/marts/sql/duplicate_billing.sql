-- uses: dispensed_fills
SELECT
    patient_id, ndc, fill_day,
    count(*) AS paid_claims,
    min(fill_id) AS first_fill_id,
    max(fill_id) AS last_fill_id,
    count(DISTINCT pharmacy_id) > 1 AS several_pharmacies,
    (sum(plan_paid_amount) - max(plan_paid_amount))::DECIMAL(20, 2) AS excess_paid
FROM dispensed_fills
WHERE ndc IS NOT NULL
GROUP BY patient_id, ndc, fill_day
HAVING paid_claims > 1
