-- uses: refresh_drugs, latest_drug_labels
SELECT
    d.*, l.generic_name IS NOT NULL AS matched, l.ndc AS label_ndc,
    l.brand_name, l.manufacturer_name, l.route, l.warnings
FROM refresh_drugs d
LEFT JOIN latest_drug_labels l
    ON lower(trim(l.generic_name, ' ')) = nullif(lower(trim(d.generic_name, ' ')), '')
QUALIFY row_number() OVER (PARTITION BY d.ndc ORDER BY l._ingested_at DESC, l.ndc) = 1
