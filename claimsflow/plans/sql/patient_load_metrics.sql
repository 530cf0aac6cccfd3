-- uses: detect_patient_changes, patient_history_load
SELECT
    snapshot_at,
    (SELECT count(*) FROM patient_snapshots s WHERE s.snapshot_at = c.snapshot_at) AS raw_rows,
    count(*) FILTER (change_type = 'new') AS new_patients,
    count(*) FILTER (change_type = 'changed') AS changed_patients,
    count(*) FILTER (change_type = 'unchanged') AS unchanged_patients,
    count(*) FILTER (change_type <> 'unchanged') AS rows_inserted,
    (SELECT count(DISTINCT patient_id) FROM patient_snapshots s WHERE s.snapshot_at <= c.snapshot_at)
        - count(*) AS absent_patients,
    (SELECT count(*) FROM patient_history_load WHERE effective_start_date <= c.snapshot_at)
        AS history_rows
FROM detect_patient_changes c
GROUP BY snapshot_at
