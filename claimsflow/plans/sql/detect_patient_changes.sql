SELECT
    patient_id,
    snapshot_at::TIMESTAMP AS snapshot_at,
    CASE
        WHEN row_number() OVER earlier = 1 THEN 'new'
        WHEN lag(plan_id) OVER earlier IS DISTINCT FROM plan_id THEN 'changed'
        WHEN lag(state) OVER earlier IS DISTINCT FROM state THEN 'changed'
        ELSE 'unchanged'
    END AS change_type,
    sha256(concat_ws('||', plan_id, state)) AS _row_hash
FROM (SELECT DISTINCT * FROM patient_snapshots)
WINDOW earlier AS (PARTITION BY patient_id ORDER BY snapshot_at)
