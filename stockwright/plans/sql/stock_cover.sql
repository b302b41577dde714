-- uses: stocked, periods, aged_purchases
SELECT code,
       stock_avail / nullif((5 * b1 + 3 * b2 + 2 * b3) / 10, 0) AS cover,
       stock_avail / nullif((b1 + b2 + b3) / 6, 0) AS cover_simple,
       days_since_sale,
       (SELECT min(age) FROM aged_purchases
        WHERE item_code = code AND coalesce(qty_moved, 1) != 0) AS days_since_purchase
FROM stocked LEFT JOIN periods USING (code)
