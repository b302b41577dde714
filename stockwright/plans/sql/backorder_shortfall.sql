-- uses: back_orders, skus
SELECT order_id, line_no, order_ref, code, bo_qty, product_id, option_no, incoming,
       -(coalesce(stock_available, 0) + incoming) AS qty_to_order
FROM back_orders JOIN skus USING (code)
WHERE qty_to_order > 0 AND code != 'miscitem' AND stage != 'Awaiting Supplier (PO Pending)'
