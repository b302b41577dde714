-- uses: kit_parts
SELECT *
FROM kit_parts
WHERE kit_name IS NOT NULL AND kit_code IN (SELECT code FROM products)
  AND NOT EXISTS (FROM products WHERE code = component_code)
