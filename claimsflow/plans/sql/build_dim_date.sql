-- uses: cleanse_fills
SELECT
    date,
    strftime(date, '%Y%m%d')::INTEGER AS date_key,
    year(date)::INTEGER AS year,
    month(date)::INTEGER AS month,
    dayofweek(date)::INTEGER + 1 AS day_of_week
FROM (SELECT DISTINCT fill_date_parsed::DATE AS date FROM cleanse_fills)
WHERE date IS NOT NULL
