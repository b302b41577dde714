-- uses: priced
SELECT brand_key, date_trunc('month', created_at)::DATE AS sale_month, sum(qty) AS units,
       round(sum(unit_price * qty - coalesce(discount, 0) * if(qty < 0, -1, 1)), 2) AS revenue,
       round(sum(qty * cost_price * if(rebate = 0, 1, rebate)), 5) AS goods_cost,
       if(revenue > 0, 1 - goods_cost / (revenue / 1.15), NULL) AS margin
FROM so_lines JOIN priced ON code = item_code
WHERE created_at IS NOT NULL AND qty IS NOT NULL AND unit_price IS NOT NULL
GROUP BY 1, 2
