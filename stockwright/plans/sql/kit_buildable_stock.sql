-- uses: kit_parts
SELECT kit_id, branch_id, kit_code, floor(coalesce(stock, 0) / need)::BIGINT AS buildable,
       code AS limiting_code
FROM (SELECT kit_id, kit_code, component_code AS code, sum(qty) AS need,
             unnest([3, 5])::BIGINT AS branch_id
      FROM kit_parts WHERE component_code IS NOT NULL AND qty > 0 GROUP BY 1, 2, 3)
LEFT JOIN (SELECT code, branch_id, sum(available) AS stock
           FROM branch_stock WHERE available > 0 GROUP BY 1, 2) USING (code, branch_id)
QUALIFY row_number() OVER (PARTITION BY kit_id, branch_id ORDER BY buildable, code) = 1
