-- uses: dispensed_fills
WITH marked AS (
    SELECT *, coalesce(day_number - max(day_number + days_supply) OVER earlier > 30, true) AS starts
    FROM dispensed_fills
    WHERE days_supply > 0 AND drug_class IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY patient_id, drug_class ORDER BY fill_day, fill_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER so_far AS episode
    FROM marked
    WINDOW so_far AS (PARTITION BY patient_id, drug_class ORDER BY fill_day, fill_id)
)
SELECT
    patient_id, drug_class,
    min(fill_day) AS first_fill_day,
    max(fill_day) AS last_fill_day,
    count(*) AS fills,
    sum(days_supply)::BIGINT AS supplied_days,
    max(day_number + days_supply) - min(day_number) AS episode_days
FROM numbered
GROUP BY patient_id, drug_class, episode
