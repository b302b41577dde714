-- uses: priced
SELECT code, on_special,
       round_even(price * 100, 0) / 100 AS current_price,
       round_even(cost * 100, 0) / 100 AS rrc,
       round_even((1 - cost / (nullif(retail_price, 0) / 1.15)) * 100, 0) / 100 AS rrp_margin,
       round_even((1 - cost / (nullif(special_price, 0) / 1.15)) * 100, 0) / 100 AS special_margin,
       round_even((1 - cost / (nullif(price, 0) / 1.15)) * 100, 0) / 100 AS current_margin,
       round_even(cost_price * soh * 100, 0) / 100 AS stock_value
FROM priced
