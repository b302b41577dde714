-- uses: periods
SELECT code AS item_code, b1 AS sales_30, b1 + b2 AS sales_90, b1 + b2 + b3 AS sales_180,
       round(b1 * 0.5 + b2 * 0.3 + b3 * 0.2, 2) AS monthly_sales,
       round(sales_180 / 6, 2) AS monthly_simple, days_since_sale
FROM periods
