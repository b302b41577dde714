-- uses: stocked, periods, open_pos
SELECT po_id, line_no, code, qty, target, surplus_qty,
       surplus_qty * coalesce(cost_price, 0) AS surplus_value
FROM (SELECT *,
             least(qty, sum(qty) OVER (PARTITION BY code ORDER BY arrival_eta NULLS LAST, po_id, line_no)
                        - greatest(target - stock_avail, 0)) AS surplus_qty
      FROM (SELECT po_id, arrival_eta, unnest(line_items, recursive := true),
                   generate_subscripts(line_items, 1)::INT AS line_no
            FROM open_pos)
      JOIN (SELECT code, cost_price, stock_avail,
                   round_even((b1 * 0.5 + b2 * 0.3 + b3 * 0.2) * 100, 0) / 100 AS monthly_sales,
                   if(b1 + b2 + b3 > 0, ceil(monthly_sales * turn), 0) AS turn_qty,
                   greatest(turn_qty, 0)::BIGINT AS target
            FROM stocked LEFT JOIN periods USING (code)
            WHERE code != 'miscitem' AND turn_qty IS NOT NULL) USING (code)
      WHERE qty > 0)
WHERE surplus_qty > 0
