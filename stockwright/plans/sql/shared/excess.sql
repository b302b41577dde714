-- uses: stocked, periods
SELECT code, brand, cost, coalesce(turn, 0) AS turn_months,
       coalesce(b1 * 0.5 + b2 * 0.3 + b3 * 0.2, 0) AS rate,
       round_even(rate * 100, 0) / 100 AS monthly_sales,
       if(monthly_sales = 0, 0, round_even(stock_avail / rate * 100, 0) / 100) AS cover,
       round_even((cover - turn_months) * monthly_sales, 0) AS beyond,
       if(beyond = 0 AND soh > 0, soh, beyond) AS qty_to_clear,
       coalesce((b1 + b2 + b3) / 6, 0) AS plain_rate,
       round_even(plain_rate * 100, 0) / 100 AS plain_sales,
       if(plain_sales = 0, 0, round_even(stock_avail / plain_rate * 100, 0) / 100) AS plain_cover,
       round_even((plain_cover - turn_months) * plain_sales, 0) AS plain_beyond,
       if(plain_beyond = 0 AND soh > 0, soh, plain_beyond) AS qty_to_clear_simple
FROM stocked LEFT JOIN periods USING (code)
WHERE is_clearable
