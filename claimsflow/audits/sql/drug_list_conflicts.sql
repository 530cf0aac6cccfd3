-- uses: cleanse_fills
WITH spread AS (
    SELECT ndc, count(*) AS versions, count(DISTINCT [COLUMNS(* EXCLUDE (ndc))]) AS "\0_values"
    FROM (SELECT DISTINCT * FROM drugs)
    GROUP BY ndc
)
SELECT
    ndc, versions,
    concat_ws(
        ', ',
        if(drug_name_values > 1, 'drug_name', NULL),
        if(generic_name_values > 1, 'generic_name', NULL),
        if(drug_class_values > 1, 'drug_class', NULL),
        if(strength_values > 1, 'strength', NULL),
        if(form_values > 1, 'form', NULL),
        if(is_opioid_values > 1, 'is_opioid', NULL),
        if(is_controlled_substance_values > 1, 'is_controlled_substance', NULL),
        if(dea_schedule_values > 1, 'dea_schedule', NULL),
        if(is_generic_values > 1, 'is_generic', NULL),
        if(awp_unit_price_values > 1, 'awp_unit_price', NULL)
    ) AS disputed_columns,
    (SELECT count(*) FROM cleanse_fills f WHERE f.ndc = spread.ndc) AS fills
FROM spread
WHERE versions > 1
