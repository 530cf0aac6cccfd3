-- uses: cleanse_fills
WITH months AS (
    SELECT
        payer,
        date_trunc('month', fill_date_parsed)::DATE AS fill_month,
        count(*) AS paid_fills,
        sum(plan_paid_amount)::DECIMAL(20, 2) AS plan_paid
    FROM cleanse_fills
    LEFT JOIN (SELECT DISTINCT * FROM health_plans) USING (plan_id)
    WHERE reject_code IS NULL AND fill_date_parsed IS NOT NULL
    GROUP BY ALL
)
SELECT months.*, (months.plan_paid - earlier.plan_paid)::DECIMAL(20, 2) AS monthly_change
FROM months
LEFT JOIN months earlier
    ON earlier.payer IS NOT DISTINCT FROM months.payer
    AND earlier.fill_month + INTERVAL 1 MONTH = months.fill_month
