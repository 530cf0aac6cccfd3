-- uses: build_fact
SELECT
    drug_class,
    date_trunc('month', fill_date_parsed)::DATE AS fill_month,
    count(*) AS total_fills,
    count(*) FILTER (is_generic) AS generic_fills,
    generic_fills / total_fills AS generic_rate,
    sum(generic_fills) OVER in_class / sum(total_fills) OVER in_class AS class_rate
FROM build_fact
GROUP BY drug_class, fill_month
WINDOW in_class AS (PARTITION BY drug_class)
