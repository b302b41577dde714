-- uses: on_order
SELECT product_id, option_no, product_name, sku.code, sku.stock_on_hand, sku.stock_available,
       coalesce(incoming, 0) AS incoming
FROM (SELECT *, unnest(sku_options) AS sku, generate_subscripts(sku_options, 1)::INT AS option_no
      FROM product_options WHERE status = 'Public')
LEFT JOIN on_order ON on_order.code = sku.code
