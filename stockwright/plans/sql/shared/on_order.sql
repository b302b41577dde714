-- uses: open_pos
SELECT line.code, sum(line.qty) AS incoming
FROM (SELECT unnest(line_items) AS line FROM open_pos)
WHERE line.qty > 0 AND line.code IS NOT NULL
GROUP BY 1
