-- uses: priced, feed_rows
SELECT code, p.supplier, coalesce(stock_status_out, '') AS old_message,
       coalesce(f.message, '') AS message, coalesce(f.message, '') != old_message AS changed
FROM priced p
LEFT JOIN feed_rows f
       ON f.supplier = p.supplier AND match_key = supplier_key AND feed_date = DATE '2024-07-01'
WHERE p.supplier IN (SELECT supplier FROM supplier_feeds WHERE feed_date = DATE '2024-07-01')
