-- uses: aged_sales
SELECT item_code AS code,
       coalesce(sum(qty) FILTER (age <= 30), 0) AS b1,
       coalesce(sum(qty) FILTER (age BETWEEN 31 AND 90), 0) AS b2,
       coalesce(sum(qty) FILTER (age > 90), 0) AS b3,
       min(age) AS days_since_sale
FROM aged_sales
WHERE age <= 180 AND item_code IS NOT NULL
GROUP BY 1
