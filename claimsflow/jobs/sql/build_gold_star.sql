-- uses: build_fact, build_dim_date, patient_history_load, refresh_drugs, latest_drug_labels
SELECT 'fact_fills' AS table_name, count(*) AS row_count, count(DISTINCT fill_id) AS key_count
FROM build_fact
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_key) FROM build_dim_date
UNION ALL SELECT 'dim_patient', count(*), count(DISTINCT patient_id) FROM patient_history_load
UNION ALL SELECT 'dim_patient_current', count(*), count(DISTINCT patient_id)
FROM patient_history_load WHERE is_current
UNION ALL SELECT 'dim_prescriber', count(*), count(*) FROM (SELECT DISTINCT * FROM prescribers)
UNION ALL SELECT 'dim_pharmacy', count(*), count(*) FROM (SELECT DISTINCT * FROM pharmacies)
UNION ALL SELECT 'dim_plan', count(*), count(*) FROM (SELECT DISTINCT * FROM health_plans)
UNION ALL SELECT 'dim_drug', count(*), count(DISTINCT ndc) FROM refresh_drugs
UNION ALL SELECT 'drug_labels', count(*), count(DISTINCT ndc) FROM latest_drug_labels
