-- uses: ingest_label_pages
SELECT * EXCLUDE (pull_id, page_skip, page_index) FROM ingest_label_pages
QUALIFY row_number() OVER (
    PARTITION BY ndc ORDER BY _ingested_at DESC, pull_id DESC, page_skip, page_index
) = 1
