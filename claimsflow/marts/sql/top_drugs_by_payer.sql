-- uses: cleanse_fills
SELECT
    payer, year,
    row_number() OVER (
        PARTITION BY payer, year ORDER BY sum(plan_paid_amount) DESC, ndc
    )::INTEGER AS spend_rank,
    ndc, drug_name,
    count(*) AS paid_fills,
    sum(plan_paid_amount)::DECIMAL(20, 2) AS plan_paid
FROM (SELECT *, year(fill_date_parsed)::INTEGER AS year FROM cleanse_fills)
LEFT JOIN (SELECT DISTINCT * FROM health_plans) USING (plan_id)
WHERE reject_code IS NULL AND year IS NOT NULL AND ndc IS NOT NULL AND plan_paid_amount IS NOT NULL
GROUP BY payer, year, ndc, drug_name
QUALIFY spend_rank <= 10
