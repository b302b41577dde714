-- uses: back_orders
SELECT order_id, line_no, order_ref, code, bo_qty, promised_date,
       (DATE '2024-07-01' - promised_date)::INT AS overdue_days
FROM back_orders
WHERE overdue_days > 0
