-- uses: label_page_walk
SELECT
    pull_id, pulled_at, announced_total,
    coalesce(first_empty, greatest(announced_total, 1)) AS end_skip,
    count(*) AS pages_needed,
    count(page) AS good_pages,
    sum(records)::BIGINT AS records,
    count(page) = count(*) AS succeeded
FROM label_page_walk
GROUP BY pull_id, pulled_at, announced_total, first_empty
