-- uses: order_lines
SELECT order_id, coalesce(line_no, 0) AS line_no, o.order_ref, o.delivery_eta, o.internal_comments,
       code, item_name, qty, option1, option2, bo_qty
FROM sales_orders o LEFT JOIN order_lines USING (order_id)
WHERE lower(o.status) = 'approved' AND o.stage = 'BO - Pending Action'
