-- uses: back_orders, open_pos
SELECT order_id, line_no, order_ref, code, bo_qty, b.stage, option2 AS typed_ref, po_id
FROM back_orders b LEFT JOIN open_pos USING (po_key)
WHERE arrival_eta IS NULL
