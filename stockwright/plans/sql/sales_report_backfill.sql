SELECT noon::DATE AS report_date, item_code,
       coalesce(sum(qty) FILTER (age <= 30), 0) AS sales_30,
       coalesce(sum(qty) FILTER (age <= 90), 0) AS sales_90,
       coalesce(sum(qty), 0) AS sales_180,
       round(sales_30 * 0.5 + (sales_90 - sales_30) * 0.3 + (sales_180 - sales_90) * 0.2, 2)
           AS monthly_sales
FROM (SELECT *, floor(epoch(noon - created_at) / 86400) AS age
      FROM so_lines,
           generate_series(TIMESTAMP '2024-06-25 12:00', TIMESTAMP '2024-07-01 12:00',
                           INTERVAL 1 DAY) AS runs(noon))
WHERE age BETWEEN 0 AND 180 AND item_code IS NOT NULL
GROUP BY 1, 2
