SELECT table_name, used.code, use_count,
       (SELECT min(p.code) FROM products p
        WHERE lower(trim(p.code, ' ')) = lower(trim(used.code, ' '))) AS suggestion
FROM (SELECT table_name, code, count(*) AS use_count
      FROM (SELECT 'so_lines', item_code FROM so_lines
            UNION ALL SELECT 'po_lines', item_code FROM po_lines
            UNION ALL SELECT 'sales_orders', unnest(line_items).code FROM sales_orders
            UNION ALL SELECT 'purchase_orders', unnest(line_items).code FROM purchase_orders
            UNION ALL SELECT 'branch_stock', code FROM branch_stock
            UNION ALL SELECT 'kits', unnest(product.components).code FROM kits
           ) AS found(table_name, code)
      GROUP BY 1, 2) used
WHERE used.code IS NOT NULL AND used.code NOT IN (SELECT code FROM products)
