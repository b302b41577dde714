-- uses: kit_parts, priced
SELECT kit_id, component_no, kit_code, component_code, qty,
       qty * (round_even(retail_price * 100, 0) / 100) AS total_retail,
       qty * (round_even(price * 100, 0) / 100) AS total_price,
       qty * (round_even(cost * 100, 0) / 100) AS total_rrc,
       CASE WHEN ends_in > 0 THEN ends_in WHEN code IS NOT NULL THEN 1500 END AS days_left,
       on_special
FROM kit_parts LEFT JOIN priced ON code = component_code
WHERE kit_name IS NOT NULL AND kit_code IN (SELECT code FROM products)
