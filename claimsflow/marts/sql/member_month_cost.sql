-- uses: cleanse_fills, patient_history_load
WITH costs AS (
    SELECT
        plan_id,
        date_trunc('month', fill_date_parsed)::DATE AS fill_month,
        sum(plan_paid_amount)::DECIMAL(20, 2) AS plan_paid
    FROM cleanse_fills
    WHERE reject_code IS NULL AND fill_date_parsed IS NOT NULL AND plan_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    costs.*,
    count(patient_id) AS members,
    plan_paid::DOUBLE / nullif(members, 0) AS cost_per_member
FROM costs
LEFT JOIN patient_history_load h
    ON h.plan_id = costs.plan_id
    AND effective_start_date <= fill_month
    AND fill_month < coalesce(effective_end_date, 'infinity')
GROUP BY costs.plan_id, fill_month, plan_paid
