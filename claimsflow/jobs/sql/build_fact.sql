-- uses: cleanse_fills, refresh_drugs
SELECT
    f.*, d.drug_class, d.is_opioid, d.is_controlled_substance, d.is_generic,
    strftime(fill_date_parsed, '%Y%m%d')::INTEGER AS date_key
FROM cleanse_fills f
LEFT JOIN refresh_drugs d ON d.ndc = f.ndc
