-- uses: dispensed_fills, fills_as_of_patient
SELECT
    plan_id,
    year(fill_day)::INTEGER AS year,
    count(*) AS paid_claims,
    count(*) FILTER (version_plan_id IS NULL) AS unknown_coverage,
    count(*) FILTER (plan_differs) AS on_other_plan,
    (sum(plan_paid_amount) FILTER (plan_differs))::DECIMAL(20, 2) AS paid_for_other_plans
FROM dispensed_fills
JOIN fills_as_of_patient USING (fill_id)
WHERE plan_id IS NOT NULL
GROUP BY ALL
