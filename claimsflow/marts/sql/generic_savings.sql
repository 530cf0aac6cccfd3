-- uses: cleanse_fills, refresh_drugs
WITH swaps AS (
    SELECT
        brand.ndc AS brand_ndc, brand.awp_unit_price AS brand_price,
        generic.ndc AS generic_ndc, generic.awp_unit_price AS generic_price
    FROM refresh_drugs brand
    JOIN refresh_drugs generic USING (strength, form)
    WHERE NOT brand.is_generic AND generic.is_generic
        AND lower(trim(brand.generic_name, ' ')) = lower(trim(generic.generic_name, ' '))
        AND generic_price > 0 AND generic_price < brand_price
    QUALIFY row_number() OVER (PARTITION BY brand_ndc ORDER BY generic_price, generic_ndc) = 1
)
SELECT
    plan_id, brand_ndc, generic_ndc,
    count(*) AS brand_fills,
    sum(ingredient_cost)::DECIMAL(20, 2) AS brand_cost,
    brand_cost::DOUBLE * (brand_price - generic_price) / brand_price AS estimated_savings
FROM cleanse_fills
JOIN swaps ON brand_ndc = ndc
WHERE reject_code IS NULL AND ingredient_cost IS NOT NULL
GROUP BY plan_id, brand_ndc, generic_ndc, brand_price, generic_price
