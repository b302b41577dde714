-- uses: order_lines
SELECT order_id, line_no, order_ref, company, stage, delivery_eta, code, item_name, bo_qty, po_key,
       is_backorder
FROM order_lines
WHERE status = 'APPROVED' AND dispatched_at IS NULL AND bo_qty > 0
