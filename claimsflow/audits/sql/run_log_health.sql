WITH placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY job_name, entity_name ORDER BY run_timestamp, run_id, status)
            AS place
    FROM (SELECT DISTINCT * FROM run_log)
), grouped AS (
    SELECT
        *,
        place - row_number() OVER (PARTITION BY job_name, entity_name, status ORDER BY place) AS streak
    FROM placed
), measured AS (
    SELECT *, count(*) OVER (PARTITION BY job_name, entity_name, status, streak) AS streak_length
    FROM grouped
)
SELECT
    job_name, entity_name,
    count(*) AS runs,
    count(*) FILTER (status = 'failed') AS failed_runs,
    coalesce(sum(rows_processed) FILTER (status = 'success'), 0)::BIGINT AS rows_processed,
    (max(run_timestamp) FILTER (status = 'success'))::TIMESTAMP AS last_success,
    coalesce(max(streak_length) FILTER (status = 'failed'), 0) AS longest_failure_streak
FROM measured
GROUP BY job_name, entity_name
