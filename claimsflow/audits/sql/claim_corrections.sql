-- uses: raw_claim_rows
WITH versions AS (
    SELECT
        fill_id,
        read_ingested_at AS corrected_at,
        coalesce(read_plan_paid_amount, 0) AS paid,
        [patient_id, prescriber_id, pharmacy_id, plan_id, ndc, drug_name, fill_date, days_supply,
            quantity_dispensed, refill_number, is_refill, channel, reject_code, ingredient_cost,
            dispensing_fee, copay_amount, plan_paid_amount, total_paid_amount, _source_system] AS sent
    FROM raw_claim_rows
    QUALIFY row_number() OVER (PARTITION BY fill_id, corrected_at ORDER BY sent) = 1
), steps AS (
    SELECT
        *,
        lag(corrected_at) OVER earlier AS previous_at,
        lag(sent) OVER earlier AS sent_before,
        lag(paid) OVER earlier AS paid_before
    FROM versions
    WINDOW earlier AS (PARTITION BY fill_id ORDER BY corrected_at NULLS FIRST)
)
SELECT
    fill_id, corrected_at, previous_at,
    array_to_string(list_filter(
        ['patient_id', 'prescriber_id', 'pharmacy_id', 'plan_id', 'ndc', 'drug_name', 'fill_date',
            'days_supply', 'quantity_dispensed', 'refill_number', 'is_refill', 'channel',
            'reject_code', 'ingredient_cost', 'dispensing_fee', 'copay_amount', 'plan_paid_amount',
            'total_paid_amount', '_source_system'],
        lambda name, place: sent[place] IS DISTINCT FROM sent_before[place]
    ), ', ') AS changed_fields,
    (paid - paid_before)::DECIMAL(20, 2) AS paid_change
FROM steps
WHERE sent_before IS NOT NULL AND sent IS DISTINCT FROM sent_before
