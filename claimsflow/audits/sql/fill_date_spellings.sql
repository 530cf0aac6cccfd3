-- uses: raw_claim_rows
SELECT
    _source_system AS source_system,
    regexp_replace(regexp_replace(fill_date, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
    count(*) AS raw_rows,
    count(*) - count(read_fill_date) AS unreadable,
    min(fill_date) FILTER (read_fill_date IS NULL) AS unreadable_example
FROM raw_claim_rows
GROUP BY ALL
