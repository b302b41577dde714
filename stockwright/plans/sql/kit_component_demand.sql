-- uses: kit_parts, periods
SELECT component_code, count(DISTINCT kit_id) AS kit_count,
       coalesce(max(own.b1 + own.b2 + own.b3), 0) AS direct_units,
       coalesce(sum(qty * (kit.b1 + kit.b2 + kit.b3)), 0) AS kit_units,
       direct_units + kit_units AS total_units
FROM kit_parts
LEFT JOIN periods kit ON kit.code = kit_code
LEFT JOIN periods own ON own.code = component_code
WHERE component_code IS NOT NULL AND qty > 0 AND kit_code IS NOT NULL
  AND kit_id IN (SELECT max(kit_id) FROM kits GROUP BY product.code)
GROUP BY 1
