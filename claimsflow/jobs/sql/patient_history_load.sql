-- uses: detect_patient_changes
SELECT
    s.* EXCLUDE (snapshot_at),
    c._row_hash,
    c.snapshot_at AS effective_start_date,
    lead(c.snapshot_at) OVER later AS effective_end_date,
    lead(c.snapshot_at) OVER later IS NULL AS is_current
FROM detect_patient_changes c
JOIN (SELECT DISTINCT * FROM patient_snapshots) s
    ON s.patient_id = c.patient_id AND s.snapshot_at::TIMESTAMP = c.snapshot_at
WHERE change_type <> 'unchanged'
WINDOW later AS (PARTITION BY c.patient_id ORDER BY c.snapshot_at)
