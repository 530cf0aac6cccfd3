-- Every raw row with empty text as null, beside what its text reads as.
WITH blanked AS (
    SELECT nullif(COLUMNS(* EXCLUDE (drop_name)), ''), drop_name FROM fills_raw
)
SELECT
    *,
    CASE
        WHEN regexp_matches(fill_date, '0000') THEN NULL
        WHEN regexp_full_match(fill_date, '\d{4}-\d\d-\d\d') THEN try_strptime(fill_date, '%Y-%m-%d')
        WHEN regexp_full_match(fill_date, '\d\d/\d\d/\d{4}') THEN try_strptime(fill_date, '%m/%d/%Y')
        WHEN regexp_full_match(fill_date, '\d\d-[A-Za-z]{3}-\d{4}')
            THEN try_strptime(fill_date, '%d-%b-%Y')
        WHEN regexp_full_match(fill_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN try_strptime(fill_date, '%Y-%m-%dT%H:%M:%S')
    END AS read_fill_date,
    CASE WHEN regexp_full_match(_ingested_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
        THEN try_strptime(_ingested_at, '%Y-%m-%dT%H:%M:%S')
    END AS read_ingested_at,
    CASE lower(trim(is_refill, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false
    END AS read_is_refill,
    try_cast(regexp_extract(
        COLUMNS('^(days_supply|quantity_dispensed|refill_number)$'), '^ *([+-]?\d+) *$', 1
    ) AS INTEGER) AS "read_\1",
    try_cast(regexp_extract(
        COLUMNS('^(.*_cost|.*_fee|.*_amount)$'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1
    ) AS DECIMAL(10, 2)) AS "read_\1"
FROM blanked
