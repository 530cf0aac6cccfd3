-- uses: raw_claim_rows
SELECT
    drop_name,
    _source_system AS source_system,
    count(*) AS raw_rows,
    count(DISTINCT fill_id) AS distinct_fills,
    count(*) FILTER (read_fill_date IS NULL) AS bad_dates,
    count(*) FILTER (read_days_supply < 0) AS negative_supply,
    count(*) FILTER (prescriber_id IS NULL) AS null_prescriber,
    count(prescriber_id) FILTER (prescriber_id NOT IN (SELECT prescriber_id FROM prescribers))
        AS orphan_prescriber,
    count(*) FILTER (
        list_count([ingredient_cost, dispensing_fee, copay_amount, plan_paid_amount,
            total_paid_amount])
        > list_count([read_ingredient_cost, read_dispensing_fee, read_copay_amount,
            read_plan_paid_amount, read_total_paid_amount])
    ) AS bad_money,
    count(*) FILTER (read_copay_amount + read_plan_paid_amount <> read_total_paid_amount)
        AS unbalanced
FROM raw_claim_rows
GROUP BY drop_name, _source_system
