-- uses: build_fact
WITH drug_years AS (
    SELECT
        drug_class, ndc, year(fill_date_parsed)::INTEGER AS year,
        count(*) AS fills, (sum(plan_paid_amount) * 100)::HUGEINT AS cents
    FROM build_fact
    WHERE reject_code IS NULL AND plan_paid_amount IS NOT NULL
    GROUP BY ALL
), class_years AS (
    SELECT
        now.drug_class, now.year,
        sum(now.fills) AS fills,
        sum(now.cents) AS cents,
        coalesce(sum(now.cents - now.fills * earlier.cents // earlier.fills), 0) AS repriced
    FROM drug_years now
    LEFT JOIN drug_years earlier
        ON earlier.ndc IS NOT DISTINCT FROM now.ndc AND earlier.year = now.year - 1
    GROUP BY ALL
)
SELECT
    now.drug_class, now.year,
    (now.cents * 0.01)::DECIMAL(20, 2) AS plan_paid,
    ((now.cents - earlier.cents) * 0.01)::DECIMAL(20, 2) AS spend_change,
    ((now.fills * earlier.cents // earlier.fills - earlier.cents) * 0.01)::DECIMAL(20, 2)
        AS volume_effect,
    (now.repriced * 0.01)::DECIMAL(20, 2) AS price_effect,
    (spend_change - volume_effect - price_effect)::DECIMAL(20, 2) AS mix_effect
FROM class_years now
JOIN class_years earlier
    ON earlier.drug_class IS NOT DISTINCT FROM now.drug_class AND earlier.year = now.year - 1
