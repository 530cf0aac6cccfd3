-- uses: dispensed_fills
-- Walks each patient's fills in order, starting each when the supply before it ends.
WITH RECURSIVE used AS (
    SELECT
        patient_id, drug_class, day_number, days_supply,
        year(fill_day)::INTEGER AS year,
        make_date(year, 12, 31) - DATE '1970-01-01' + 1 AS next_year,
        row_number() OVER (PARTITION BY patient_id, drug_class, year ORDER BY fill_day, fill_id) AS n
    FROM dispensed_fills
    WHERE days_supply > 0 AND (drug_class = 'Statin' OR drug_class LIKE 'Antidiabetic%')
), walk AS (
    SELECT *, day_number AS starts FROM used WHERE n = 1
    UNION ALL
    SELECT used.*, greatest(used.day_number, walk.starts + walk.days_supply)
    FROM walk
    JOIN used USING (patient_id, drug_class, year)
    WHERE used.n = walk.n + 1
)
SELECT
    patient_id, drug_class, year,
    count(*) AS fills,
    max(next_year - day_number)::INTEGER AS period_days,
    sum(greatest(least(days_supply, next_year - starts), 0))::INTEGER AS covered_days,
    covered_days / period_days AS covered_share
FROM walk
GROUP BY patient_id, drug_class, year
