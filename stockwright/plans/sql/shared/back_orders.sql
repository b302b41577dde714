-- uses: order_lines
SELECT *, delivery_eta::DATE AS promised_date
FROM order_lines
WHERE status = 'APPROVED' AND dispatched_at IS NULL AND is_backorder AND bo_qty > 0
