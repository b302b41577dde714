-- uses: feed_rows
SELECT supplier, feed_date, stock_code, match_key, units, message FROM feed_rows
