-- uses: cleanse_fills
SELECT
    date_trunc('month', fill_date_parsed)::DATE AS fill_month,
    (12 * (year(_ingested_at) - year(fill_date_parsed))
        + month(_ingested_at) - month(fill_date_parsed))::INTEGER AS lag_months,
    count(*) AS fills,
    sum(plan_paid_amount)::DECIMAL(20, 2) AS plan_paid,
    sum(fills) OVER (PARTITION BY fill_month ORDER BY lag_months)
        / sum(fills) OVER (PARTITION BY fill_month) AS complete_share
FROM cleanse_fills
WHERE fill_date_parsed IS NOT NULL AND _ingested_at IS NOT NULL
GROUP BY fill_month, lag_months
