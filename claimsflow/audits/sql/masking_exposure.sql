-- uses: mask_patients
WITH compared AS (
    SELECT snapshot_at, count(*) OVER alike AS lookalikes
    FROM mask_patients
    WINDOW alike AS (
        PARTITION BY snapshot_at, first_name, last_name, date_of_birth, gender, state, plan_id
    )
)
SELECT
    snapshot_at,
    count(*) AS patients,
    count(*) FILTER (lookalikes = 1) AS unique_patients,
    count(*) FILTER (lookalikes < 5) AS exposed_patients
FROM compared
GROUP BY snapshot_at
