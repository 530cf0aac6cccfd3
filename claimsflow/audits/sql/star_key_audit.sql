-- uses: surviving_claims
WITH uses AS (
    SELECT key_column, key_value
    FROM surviving_claims
    UNPIVOT INCLUDE NULLS (
        key_value FOR key_column IN (patient_id, prescriber_id, pharmacy_id, plan_id, ndc)
    )
), listed(key_column, key_value, matches) AS (
    SELECT 'patient_id', patient_id, count(*) FROM patient_snapshots GROUP BY patient_id
    UNION ALL SELECT 'prescriber_id', prescriber_id, count(*) FROM prescribers GROUP BY prescriber_id
    UNION ALL SELECT 'pharmacy_id', pharmacy_id, count(*) FROM pharmacies GROUP BY pharmacy_id
    UNION ALL SELECT 'plan_id', plan_id, count(*) FROM health_plans GROUP BY plan_id
    UNION ALL SELECT 'ndc', ndc, count(*) FROM drugs GROUP BY ndc
)
SELECT
    name AS key_column,
    count(uses.key_column) - count(key_value) AS null_fills,
    count(key_value) FILTER (matches IS NULL) AS orphan_fills,
    count(DISTINCT key_value) FILTER (matches IS NULL) AS orphan_keys,
    count(matches) AS matched_fills,
    coalesce(sum(matches - 1), 0)::BIGINT AS fanout_rows
FROM uses
LEFT JOIN listed USING (key_column, key_value)
RIGHT JOIN unnest(['patient_id', 'prescriber_id', 'pharmacy_id', 'plan_id', 'ndc']) wanted(name)
    ON name = uses.key_column
GROUP BY name
