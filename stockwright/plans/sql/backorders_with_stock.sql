-- uses: back_orders, skus
SELECT order_id, line_no, order_ref, code, bo_qty, product_id, option_no,
       stock_on_hand, stock_available
FROM back_orders JOIN skus USING (code)
WHERE stock_on_hand > 0 AND code != 'miscitem'
