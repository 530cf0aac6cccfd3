SELECT * FROM drugs
QUALIFY row_number() OVER (
    PARTITION BY ndc
    ORDER BY drug_name, generic_name, drug_class, strength, form, is_opioid,
        is_controlled_substance, dea_schedule, is_generic, awp_unit_price
) = 1
