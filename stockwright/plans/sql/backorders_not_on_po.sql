-- uses: back_orders, open_pos
SELECT order_id, line_no, order_ref, code, bo_qty, option2 AS typed_ref, promised_date
FROM back_orders JOIN open_pos USING (po_key)
WHERE code != 'miscitem'
GROUP BY ALL
HAVING bool_or(list_contains([it.code FOR it IN line_items IF it.qty > 0], code)) IS NOT TRUE
