-- uses: skus
SELECT * FROM skus
UNION ALL
SELECT product_id, 0, product_name, NULL, NULL, NULL, 0
FROM product_options
WHERE status = 'Public' AND coalesce(len(sku_options), 0) = 0
