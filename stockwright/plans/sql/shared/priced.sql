SELECT *,
       special_start + to_days(special_days) AS special_end,
       coalesce(special_end >= TIMESTAMP '2024-07-01 12:00', false) AS on_special,
       1 + floor(epoch(special_end - TIMESTAMP '2024-07-01 12:00') / 86400)::INT AS ends_in,
       CASE WHEN on_special THEN special_price ELSE retail_price END AS price,
       cost_price * CASE WHEN rebate = 0 THEN 1 ELSE rebate END
           - CASE WHEN scan_end >= TIMESTAMP '2024-07-01 12:00' THEN scan_value ELSE 0 END AS cost,
       coalesce(lower(regexp_replace(brand, '[ \r$()/-]', '', 'g')), '') AS brand_key,
       nullif(lower(regexp_replace(supplier_code, '[ \r$()/-]', '', 'g')), '') AS supplier_key
FROM (SELECT * REPLACE (
          coalesce(retail_price, 0) AS retail_price, coalesce(cost_price, 0) AS cost_price,
          coalesce(landed_cost, 0) AS landed_cost, coalesce(special_price, 0) AS special_price,
          coalesce(special_days, 0) AS special_days, coalesce(rebate, 0) AS rebate,
          coalesce(scan_value, 0) AS scan_value, coalesce(soh, 0) AS soh,
          coalesce(stock_avail, 0) AS stock_avail, coalesce(incoming, 0) AS incoming)
      FROM products)
