SELECT DISTINCT
    patient_id,
    left(first_name, 1) || 'XXXXXXX' AS first_name,
    left(last_name, 1) || 'XXXXXXX' AS last_name,
    CASE WHEN date_of_birth IS NOT NULL THEN DATE '1900-01-01' END AS date_of_birth,
    gender, state, plan_id,
    snapshot_at::TIMESTAMP AS snapshot_at
FROM patient_snapshots
