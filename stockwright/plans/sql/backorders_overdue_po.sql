-- uses: back_orders, open_pos
SELECT order_id, line_no, order_ref, code, bo_qty, po_id, promised_date, arrival_date,
       (arrival_date - promised_date)::INT AS overdue_days
FROM back_orders JOIN open_pos USING (po_key)
WHERE arrival_date < DATE '2024-07-01' AND promised_date IS NOT NULL
