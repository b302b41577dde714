-- uses: priced
SELECT brand_key, count(DISTINCT code) AS item_count, count(*) AS observations,
       if(sum(dx * dx) >= 1e-6, sum(dx * dy) / sum(dx * dx), NULL) AS elasticity
FROM (SELECT brand_key, code,
             x - avg(x) OVER (PARTITION BY code) AS dx, y - avg(y) OVER (PARTITION BY code) AS dy
      FROM (SELECT brand_key, code, ln(sum(qty)) AS y, ln(sum(unit_price * qty) / sum(qty)) AS x
            FROM so_lines JOIN priced ON code = item_code
            WHERE qty > 0 AND unit_price > 0 AND created_at IS NOT NULL AND code != 'miscitem'
            GROUP BY brand_key, code, date_trunc('week', created_at)))
GROUP BY 1
