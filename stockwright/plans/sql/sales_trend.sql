-- uses: aged_sales
SELECT item_code,
       coalesce(sum(qty) FILTER (step = 5), 0) AS t180,
       coalesce(sum(qty) FILTER (step = 4), 0) AS t150,
       coalesce(sum(qty) FILTER (step = 3), 0) AS t120,
       coalesce(sum(qty) FILTER (step = 2), 0) AS t90,
       coalesce(sum(qty) FILTER (step = 1), 0) AS t60,
       coalesce(sum(qty) FILTER (step = 0), 0) AS t30
FROM (SELECT *, (max(created_at::DATE) OVER () - created_at::DATE) // 30 AS step
      FROM aged_sales WHERE age <= 178)
WHERE item_code IS NOT NULL
GROUP BY 1
