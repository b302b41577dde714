SELECT code, epoch(finish - start) / 86400 AS promo_days,
       coalesce(sum(qty) FILTER (created_at >= start), 0) AS promo_units,
       coalesce(sum(qty) FILTER (created_at < start), 0) AS base_units,
       round(coalesce(sum(unit_price * qty) FILTER (created_at >= start), 0), 2) AS promo_revenue,
       round(coalesce(sum(unit_price * qty) FILTER (created_at < start), 0), 2) AS base_revenue,
       if(base_units > 0, promo_units / base_units - 1, NULL) AS uplift
FROM (SELECT code, special_start AS start,
             least(TIMESTAMP '2024-07-01 12:00', special_start + to_days(special_days)) AS finish
      FROM products
      WHERE special_start < TIMESTAMP '2024-07-01 12:00' AND special_days BETWEEN 1 AND 998)
LEFT JOIN so_lines
       ON item_code = code AND created_at >= start - (finish - start) AND created_at < finish
GROUP BY 1, 2
