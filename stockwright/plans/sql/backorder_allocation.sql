-- uses: back_orders, priced
SELECT order_id, line_no, code, queue_no, bo_qty,
       least(upto, on_hand) - least(upto - bo_qty, on_hand) AS from_stock,
       least(upto, supply) - least(upto - bo_qty, supply) - from_stock AS from_incoming,
       bo_qty - from_stock - from_incoming AS unfilled
FROM (SELECT order_id, line_no, code, bo_qty,
             greatest(soh, 0) AS on_hand, on_hand + greatest(incoming, 0) AS supply,
             row_number() OVER queue AS queue_no, sum(bo_qty) OVER queue AS upto
      FROM back_orders JOIN priced USING (code)
      WHERE code != 'miscitem'
      WINDOW queue AS (PARTITION BY code ORDER BY created_at NULLS LAST, order_id, line_no))
