-- Each offset that a pull asks for, with the answer if it is a good one.
WITH answers AS (
    SELECT DISTINCT
        pull_id, page_skip, pulled_at::TIMESTAMP AS pulled_at,
        CASE WHEN http_status = 200 AND json_valid(body) THEN
            CASE WHEN json_type(body) = 'OBJECT' THEN body END
        END AS page
    FROM label_pages
), pulls AS (
    SELECT
        pull_id,
        max(pulled_at) FILTER (page_skip = 0) AS pulled_at,
        coalesce(
            max(try_cast(page ->> '$.meta.results.total' AS BIGINT)) FILTER (page_skip = 0), 0
        ) AS announced_total
    FROM answers
    GROUP BY pull_id
), asked AS (
    SELECT *, unnest(range(0, greatest(announced_total, 1), 100))::INTEGER AS page_skip FROM pulls
)
SELECT
    asked.*,
    page,
    coalesce(json_array_length(page, '$.results'), 0) AS records,
    min(asked.page_skip) FILTER (asked.page_skip > 0 AND page IS NOT NULL AND records = 0)
        OVER (PARTITION BY pull_id) AS first_empty
FROM asked
LEFT JOIN answers USING (pull_id, page_skip)
QUALIFY first_empty IS NULL OR asked.page_skip < first_empty
