-- uses: active_parts
SELECT kit_id, kit_code, total_retail, total_price, total_rrc,
       round_even(total_retail * 0.99, 0) AS new_rrp,
       new_rrp - kit_retail AS rrp_change,
       round_even((1 - total_rrc * 1.15 / nullif(new_rrp, 0)) * 100, 0) / 100 AS rrp_margin,
       if(any_special, round_even(total_price * 0.99, 0), NULL) AS new_special,
       round_even((1 - total_rrc * 1.15 / nullif(new_special, 0)) * 100, 0) / 100 AS special_margin,
       if(any_special, days_left, NULL) AS new_days
FROM (SELECT kit_id, kit_code, kit.retail_price AS kit_retail,
             round(coalesce(sum(qty * item.retail_price), 0), 2) AS total_retail,
             round(coalesce(sum(qty * item.price), 0), 2) AS total_price,
             round(coalesce(sum(qty * round_even(item.cost * 100, 0) / 100), 0), 2) AS total_rrc,
             bool_or(item.on_special) AS any_special,
             min(if(item.on_special, item.ends_in, 1500)) AS days_left
      FROM active_parts GROUP BY 1, 2, 3)
