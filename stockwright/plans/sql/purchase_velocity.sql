-- uses: aged_purchases
SELECT item_code,
       coalesce(sum(qty) FILTER (age <= 30), 0) AS ordered_30,
       coalesce(sum(qty) FILTER (age <= 90), 0) AS ordered_90,
       coalesce(sum(qty), 0) AS ordered_180,
       min(age) AS days_since_order
FROM aged_purchases
WHERE age <= 180 AND item_code IS NOT NULL
GROUP BY 1
