-- uses: patient_history_load
SELECT
    later.patient_id,
    later.effective_start_date AS changed_at,
    earlier.plan_id AS old_plan_id,
    later.plan_id AS new_plan_id
FROM patient_history_load earlier
JOIN patient_history_load later
    ON later.patient_id = earlier.patient_id
    AND later.effective_start_date = earlier.effective_end_date
WHERE earlier.plan_id IS DISTINCT FROM later.plan_id
