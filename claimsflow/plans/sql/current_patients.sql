-- uses: patient_history_load
SELECT * EXCLUDE (_row_hash, effective_end_date, is_current)
FROM patient_history_load
WHERE is_current
