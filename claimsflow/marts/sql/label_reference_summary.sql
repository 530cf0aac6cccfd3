-- uses: latest_drug_labels
SELECT
    manufacturer_name, route,
    count(*) AS label_count,
    count(DISTINCT nullif(lower(trim(generic_name, ' ')), '')) AS generic_names,
    count(warnings) AS with_warnings,
    count(*) FILTER (ndc IN (SELECT ndc FROM drugs)) AS in_drug_list
FROM latest_drug_labels
GROUP BY manufacturer_name, route
