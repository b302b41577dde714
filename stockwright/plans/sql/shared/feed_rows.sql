SELECT *,
       nullif(lower(regexp_replace(stock_code, '[ \r$()/-]', '', 'g')), '') AS match_key,
       try_cast(CASE
           WHEN layout IN (2, 6)
               THEN regexp_extract(regexp_replace(quantity, '[ \r+()/-]', '', 'g'), '^\d+$')
           WHEN layout != 3 THEN regexp_extract(trim(quantity, ' '), '^-?\d+(\.\d+)?$')
       END AS DOUBLE) AS units,
       coalesce(if(layout = 3, quantity = 'AVAILABLE', units > 0), false) AS in_stock,
       if(in_stock, 'In stock with Supplier', 'Please contact us to enquire') AS message
FROM supplier_feeds
WHERE NOT EXISTS (FROM lookups WHERE list_name = 'feed_brand' AND entry = supplier)
   OR EXISTS (FROM lookups WHERE list_name = 'feed_brand' AND entry = supplier AND detail = brand)
