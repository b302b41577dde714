SELECT order_ref, created_at, item_code, brand, supplier, qty,
       unit_price * qty - coalesce(IF(qty < 0, -discount, discount), 0) AS revenue,
       qty * (cost_price * coalesce(nullif(rebate, 0), 1)) AS goods_cost,
       CASE WHEN revenue > 0 THEN 1 - goods_cost / (revenue / 1.15::DOUBLE) END AS margin
FROM so_lines LEFT JOIN products ON code = item_code
