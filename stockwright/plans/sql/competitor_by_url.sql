-- uses: priced, rival_pages
SELECT code, round_even(priced.price * 100, 0) / 100 AS current_price,
       round_even(cost * 100, 0) / 100 AS rrc,
       coalesce(latest.price, 0) AS rival_price, current_price - rival_price AS gap,
       CASE sign(gap) WHEN 1 THEN 'Too High' WHEN -1 THEN 'Too Low' ELSE '' END AS verdict,
       round_even((1 - rrc * 1.15 / nullif(current_price, 0)) * 1000, 0) / 1000 AS margin,
       round_even((1 - rrc * 1.15 / nullif(rival_price, 0)) * 1000, 0) / 1000 AS rival_margin
FROM priced
LEFT JOIN (SELECT DISTINCT ON (url) url, price, problem FROM rival_pages WHERE kind = 'product'
           ORDER BY fetched_at DESC, download_id DESC) latest
       ON url = competitor_url AND problem IS NULL
