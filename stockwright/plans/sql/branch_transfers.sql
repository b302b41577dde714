-- uses: stocked, side_stock, side_sales, kept_codes
SELECT code, if(main_stock = 0, 'to_main', 'to_satellite') AS direction,
       if(main_stock = 0, sat_stock - round_even(sat_stock / 4 + 0.1, 0),
          round_even(main_stock / 4 + 0.1, 0)) AS qty,
       sat_stock, main_stock,
       coalesce(sat_sales, 0) AS sat_sales, coalesce(main_sales, 0) AS main_sales
FROM stocked JOIN side_stock USING (code) LEFT JOIN side_sales USING (code)
WHERE stock_avail > 1 AND brand IS DISTINCT FROM 'Packaging'
  AND (sat_stock > 1 AND main_stock = 0
       OR sat_stock = 0 AND main_stock > 1 AND code NOT IN (FROM kept_codes))
