-- uses: cleanse_fills, patient_history_load
WITH versions AS (
    SELECT *, min(effective_start_date) OVER (PARTITION BY patient_id) AS first_start
    FROM patient_history_load
)
SELECT
    f.fill_id, f.patient_id, f.plan_id AS claim_plan_id,
    v.effective_start_date AS version_start, v.plan_id AS version_plan_id, v.state AS version_state,
    f.plan_id <> v.plan_id AS plan_differs
FROM cleanse_fills f
LEFT JOIN versions v
    ON v.patient_id = f.patient_id
    AND fill_date_parsed >= if(effective_start_date = first_start, '-infinity', effective_start_date)
    AND fill_date_parsed < coalesce(effective_end_date, 'infinity')
