WITH verdicts AS (
    SELECT drop_name, EXISTS (
        SELECT 1 FROM fill_drops other
        WHERE other.arrived_at < own.arrived_at AND other.modified_at >= own.modified_at
    ) AS missed
    FROM fill_drops own
), loaded AS (
    SELECT fill_id FROM fills_raw JOIN verdicts USING (drop_name) WHERE NOT missed
)
SELECT
    drop_name, missed,
    count(fill_id) AS raw_rows,
    count(DISTINCT fill_id) AS distinct_fills,
    count(DISTINCT fill_id) FILTER (fill_id NOT IN (SELECT fill_id FROM loaded)) AS lost_fills
FROM verdicts
LEFT JOIN fills_raw USING (drop_name)
GROUP BY drop_name, missed
