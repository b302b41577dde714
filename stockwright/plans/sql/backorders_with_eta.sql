-- uses: back_orders, open_pos
SELECT order_id, line_no, order_ref, code, bo_qty, po_id, p.stage AS po_stage, arrival_eta,
       strftime(arrival_date + 3, '%d/%m/%Y') AS customer_eta
FROM back_orders b JOIN open_pos p USING (po_key)
WHERE arrival_eta IS NOT NULL AND b.stage != 'Backorder'
