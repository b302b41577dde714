-- uses: side_stock
SELECT * FROM side_stock
