-- uses: back_orders, open_pos, skus
SELECT order_id, line_no, b.code, bo_qty,
       count(*) FILTER (arrival_eta IS NOT NULL AND b.stage != 'Backorder') > 0 AS has_eta,
       count(*) FILTER (arrival_eta IS NULL) > 0 AS no_eta,
       count(*) FILTER (promised_date < DATE '2024-07-01') > 0 AS past_promise,
       count(promised_date) FILTER (arrival_date < DATE '2024-07-01') > 0 AS overdue_po,
       count(*) FILTER (arrival_date > promised_date) > 0 AS late_po,
       count(*) FILTER (stock_on_hand > 0) > 0 AS in_stock,
       count(*) FILTER (b.stage != 'Awaiting Supplier (PO Pending)'
                        AND coalesce(stock_available, 0) + incoming < 0) > 0 AS uncovered
FROM back_orders b
LEFT JOIN open_pos USING (po_key)
LEFT JOIN skus ON skus.code = b.code AND skus.code != 'miscitem'
GROUP BY 1, 2, 3, 4
