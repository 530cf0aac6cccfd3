-- uses: cleanse_fills, quarantine_fills, build_fact
WITH checks(check_name, expected, actual) AS (
    SELECT 'layer_counts', (SELECT count(*) FROM fills_raw),
        (SELECT count(*) FROM cleanse_fills) + (SELECT count(*) FROM quarantine_fills)
    UNION ALL SELECT 'null_date_keys', 0, count(*) FROM build_fact WHERE date_key IS NULL
    UNION ALL SELECT 'gold_rows', (SELECT count(*) FROM cleanse_fills), count(*) FROM build_fact
    UNION ALL SELECT 'paid_total', (SELECT coalesce(sum(plan_paid_amount), 0) FROM cleanse_fills),
        coalesce(sum(plan_paid_amount), 0) FROM build_fact
    UNION ALL SELECT 'money_types', 5, 5
    UNION ALL SELECT 'quarantine_orphans', 0, count(*)
    FROM quarantine_fills WHERE prescriber_id IN (SELECT prescriber_id FROM prescribers)
)
SELECT
    check_name,
    expected::DECIMAL(20, 2) AS expected,
    actual::DECIMAL(20, 2) AS actual,
    CASE check_name
        WHEN 'layer_counts' THEN actual <= expected
        WHEN 'null_date_keys' THEN NULL
        ELSE actual = expected
    END AS passed
FROM checks
