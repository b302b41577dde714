-- uses: priced
SELECT CASE grouping(supplier, brand_key) WHEN 0 THEN 'brand' WHEN 1 THEN 'supplier' ELSE 'all'
       END AS grain,
       supplier, brand_key, count(*) AS sku_count, coalesce(sum(soh), 0) AS units,
       coalesce(sum(value), 0) AS stock_value, count(*) FILTER (is_dead) AS dead_count,
       coalesce(sum(value) FILTER (is_dead), 0) AS dead_value
FROM (SELECT coalesce(supplier, '') AS supplier, brand_key, soh, cost_price * soh AS value,
             NOT EXISTS (FROM so_lines WHERE item_code = code AND qty > 0
                           AND created_at > TIMESTAMP '2024-01-02 12:00') AS is_dead
      FROM priced WHERE soh > 0)
GROUP BY ROLLUP (supplier, brand_key)
