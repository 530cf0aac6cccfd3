-- uses: build_fact
SELECT
    drug_class,
    count(*) AS total_fills,
    sum(plan_paid_amount)::DECIMAL(20, 2) AS total_plan_paid,
    count(*) FILTER (is_opioid) AS opioid_fills,
    count(*) FILTER (is_generic) / count(*) AS generic_dispensing_rate
FROM build_fact
GROUP BY drug_class
