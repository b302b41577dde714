SELECT code, catalogue_qty, options_qty, branch_qty,
       greatest(coalesce(catalogue_qty, 0), coalesce(options_qty, 0), coalesce(branch_qty, 0))
           - least(coalesce(catalogue_qty, 0), coalesce(options_qty, 0), coalesce(branch_qty, 0))
           AS spread
FROM (SELECT code, coalesce(stock_avail, 0) AS catalogue_qty FROM products)
FULL JOIN (SELECT sku.code, coalesce(sum(sku.stock_available), 0) AS options_qty
           FROM (SELECT unnest(sku_options) AS sku FROM product_options) GROUP BY 1) USING (code)
FULL JOIN (SELECT code, coalesce(sum(available), 0) AS branch_qty
           FROM branch_stock GROUP BY 1) USING (code)
WHERE code IS NOT NULL AND spread > 0
