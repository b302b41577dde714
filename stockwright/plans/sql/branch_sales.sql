-- uses: side_sales
SELECT * FROM side_sales
