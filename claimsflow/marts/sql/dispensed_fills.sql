-- uses: build_fact
SELECT *, fill_date_parsed::DATE AS fill_day, fill_day - DATE '1970-01-01' AS day_number
FROM build_fact
WHERE reject_code IS NULL AND patient_id IS NOT NULL AND fill_date_parsed IS NOT NULL
