-- uses: build_fact
SELECT
    grouping(payer, drug_class, year)::INTEGER AS rolled_up,
    payer, drug_class, year,
    count(*) AS total_fills,
    sum(plan_paid_amount)::DECIMAL(20, 2) AS total_plan_paid,
    count(*) FILTER (is_opioid) AS opioid_fills,
    count(*) FILTER (is_generic) / count(*) AS generic_dispensing_rate
FROM (SELECT *, year(fill_date_parsed)::INTEGER AS year FROM build_fact)
LEFT JOIN (SELECT DISTINCT * FROM health_plans) USING (plan_id)
GROUP BY CUBE (payer, drug_class, year)
HAVING count(*) > 0
