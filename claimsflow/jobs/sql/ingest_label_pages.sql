-- uses: label_page_walk, label_pull_report
WITH records AS (
    SELECT
        pull_id, page_skip, pulled_at,
        unnest(range(records::BIGINT))::INTEGER AS page_index,
        unnest(json_extract(page, '$.results[*]')) AS label
    FROM label_page_walk
    WHERE pull_id IN (SELECT pull_id FROM label_pull_report WHERE succeeded)
)
SELECT
    pull_id, page_skip, page_index,
    label ->> '$.openfda.product_ndc[0]' AS ndc,
    label ->> '$.openfda.brand_name[0]' AS brand_name,
    label ->> '$.openfda.generic_name[0]' AS generic_name,
    label ->> '$.openfda.manufacturer_name[0]' AS manufacturer_name,
    label ->> '$.openfda.route[0]' AS route,
    CASE WHEN json_array_length(label, '$.warnings') > 0
        THEN left(array_to_string(label ->> '$.warnings[*]', ' '), 2000)
    END AS warnings,
    label::VARCHAR AS _raw_json,
    pulled_at AS _ingested_at
FROM records
