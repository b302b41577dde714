-- uses: priced, feed_rows
SELECT code, if(is_due, implied, stock_status_out) AS stock_status_out, is_due AS updated
FROM (SELECT *, sent_feed AND implied != coalesce(stock_status_out, '') AS is_due
      FROM (SELECT code, stock_status_out,
                   EXISTS (FROM supplier_feeds f WHERE f.supplier = p.supplier
                             AND feed_date = DATE '2024-07-01') AS sent_feed,
                   (SELECT coalesce(first(message ORDER BY in_stock DESC), '') FROM feed_rows f
                    WHERE f.supplier = p.supplier AND match_key = supplier_key
                      AND feed_date = DATE '2024-07-01') AS implied
            FROM priced p))
