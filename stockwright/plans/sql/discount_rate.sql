-- uses: aged_sales
SELECT *, coalesce(round_even(discount_total / nullif(gross, 0) * 100, 0) / 100, 0) AS discount_rate
FROM (SELECT item_code,
             round_even(coalesce(sum(unit_price * qty), 0) * 100, 0) / 100 AS gross,
             round_even(coalesce(sum(if(qty < 0, -discount, discount)), 0) * 100, 0) / 100
                 AS discount_total
      FROM aged_sales
      WHERE age <= 178 AND item_code IS NOT NULL
      GROUP BY 1)
