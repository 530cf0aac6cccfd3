-- uses: dispensed_fills
-- Lists every subset of every basket.
WITH RECURSIVE items AS (
    SELECT DISTINCT patient_id, date_trunc('month', fill_day) AS fill_month, drug_class
    FROM dispensed_fills
    WHERE drug_class IS NOT NULL
), subsets AS (
    SELECT *, drug_class AS classes, 1 AS class_count FROM items
    UNION ALL
    SELECT items.*, classes || ' + ' || items.drug_class, class_count + 1
    FROM subsets
    JOIN items USING (patient_id, fill_month)
    WHERE items.drug_class > subsets.drug_class
), counted AS (
    SELECT
        classes, class_count, count(*) AS baskets,
        (SELECT count(DISTINCT (patient_id, fill_month)) FROM items) AS total
    FROM subsets
    GROUP BY classes, class_count
)
SELECT classes, class_count, baskets, baskets / total AS support
FROM counted
WHERE class_count >= 2 AND baskets >= 3 AND 1000 * baskets >= total
