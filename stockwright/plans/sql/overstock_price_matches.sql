-- uses: excess, market
SELECT code, qty_to_clear, current_price, min_price, cost AS rrc,
       qty_to_clear * (current_price - min_price) AS markdown_cost,
       1 - cost * 1.15 / min_price AS matched_margin, matched_margin > 0 AS still_pays
FROM excess JOIN market USING (code)
WHERE qty_to_clear > 0 AND verdict = 'Too High' AND min_price > 0 AND min_price != 99999
