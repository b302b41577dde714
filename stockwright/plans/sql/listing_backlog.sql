-- uses: stocked
SELECT code, style_code, brand, product_name, soh, incoming,
       CASE WHEN soh > 0 THEN 1 WHEN soh < 1 AND incoming > 0 THEN 2 ELSE 3 END AS listing_priority,
       'Please confirm' AS category_loaded, 'Please confirm' AS ref_url
FROM products
WHERE coalesce(description, '') = '' AND brand IS DISTINCT FROM 'Packaging'
  AND code IN (SELECT code FROM stocked)
  AND NOT EXISTS (FROM lookups WHERE list_name = 'listing_exclusion' AND entry = code)
