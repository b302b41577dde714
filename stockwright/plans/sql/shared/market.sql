-- uses: priced, listed_offers
SELECT code, priced.price AS current_price,
       coalesce(own, 99999) AS own_price, coalesce(lowest, 99999) AS min_price,
       current_price - min_price AS gap,
       CASE sign(gap) WHEN 1 THEN 'Too High' WHEN -1 THEN 'Too Low' ELSE '' END AS verdict
FROM priced
LEFT JOIN (SELECT listed_name, min(price) FILTER (shop = 'own') AS own,
                  min(price) FILTER (shop != 'own') AS lowest
           FROM listed_offers GROUP BY 1) ON listed_name = comparison_name
WHERE comparison_name != ''
