-- uses: refresh_drugs, latest_drug_labels
SELECT
    d.*, l.ndc IS NOT NULL AS matched, l.ndc AS label_ndc,
    l.brand_name, l.manufacturer_name, l.route, l.warnings
FROM refresh_drugs d
LEFT JOIN latest_drug_labels l ON l.ndc = d.ndc
