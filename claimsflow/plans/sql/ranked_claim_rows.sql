-- uses: raw_claim_rows, refresh_drugs
-- Every raw row as it would be in silver. Of any set of a claim's rows, the lowest precedence wins.
SELECT
    r.fill_id, r.patient_id, r.prescriber_id, r.pharmacy_id, r.plan_id, r.ndc, d.drug_name,
    read_fill_date AS fill_date_parsed,
    try_cast(abs(read_days_supply::BIGINT) AS INTEGER) AS days_supply,
    read_quantity_dispensed AS quantity_dispensed,
    read_refill_number AS refill_number,
    read_is_refill AS is_refill,
    r.channel, r.reject_code,
    read_ingredient_cost AS ingredient_cost,
    read_dispensing_fee AS dispensing_fee,
    read_copay_amount AS copay_amount,
    read_plan_paid_amount AS plan_paid_amount,
    read_total_paid_amount AS total_paid_amount,
    r._source_system,
    read_ingested_at AS _ingested_at,
    CASE
        WHEN r.prescriber_id IS NULL THEN 'null_key'
        WHEN r.prescriber_id NOT IN (SELECT prescriber_id FROM prescribers) THEN 'orphan_key'
    END AS quarantine_reason,
    r.drop_name,
    dense_rank() OVER (
        PARTITION BY r.fill_id
        ORDER BY read_ingested_at DESC NULLS LAST, r.patient_id, r.prescriber_id, r.pharmacy_id,
            r.plan_id, r.ndc, r.drug_name, r.fill_date, r.days_supply, r.quantity_dispensed,
            r.refill_number, r.is_refill, r.channel, r.reject_code, r.ingredient_cost,
            r.dispensing_fee, r.copay_amount, r.plan_paid_amount, r.total_paid_amount,
            r._source_system, r._ingested_at
    ) AS precedence
FROM raw_claim_rows r
LEFT JOIN refresh_drugs d ON d.ndc = r.ndc
