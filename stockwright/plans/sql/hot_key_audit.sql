WITH keys AS (
    SELECT 'products' AS table_name, column_name, key
    FROM products UNPIVOT INCLUDE NULLS (
        key FOR column_name IN (brand, supplier, supplier_code, comparison_name, competitor_url))
    UNION ALL SELECT 'so_lines', 'order_ref', order_ref FROM so_lines
    UNION ALL SELECT 'so_lines', 'item_code', item_code FROM so_lines
    UNION ALL SELECT 'po_lines', 'item_code', item_code FROM po_lines
    UNION ALL SELECT 'supplier_feeds', 'stock_code', stock_code FROM supplier_feeds)
SELECT table_name, column_name, key, count(*) AS row_count,
       (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS table_rows
FROM keys
GROUP BY 1, 2, 3
QUALIFY 100 * row_count > table_rows
