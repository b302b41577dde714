-- uses: order_lines, priced, feed_rows
SELECT order_id, line_no, code, supplier, supplier_code, bo_qty
FROM order_lines JOIN priced p USING (code)
WHERE lower(status) = 'approved' AND stage = 'BO - Pending Action' AND bo_qty > 0
  AND EXISTS (FROM feed_rows f WHERE f.supplier = p.supplier AND match_key = supplier_key
                AND feed_date = DATE '2024-07-01' AND in_stock)
