-- uses: ranked_claim_rows
SELECT
    fill_id,
    count(*) AS raw_rows,
    max(precedence) AS versions,
    count(DISTINCT drop_name) AS drops,
    max(plan_paid_amount) FILTER (precedence = 1) AS kept_plan_paid,
    (coalesce(sum(plan_paid_amount), 0) - coalesce(kept_plan_paid, 0))::DECIMAL(20, 2)
        AS removed_plan_paid
FROM ranked_claim_rows
GROUP BY fill_id
HAVING count(*) > 1
