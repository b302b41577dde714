-- uses: open_pos, skus, priced
SELECT check_name, supplier, match_key, count(*) AS row_count, count(DISTINCT raw) AS spellings
FROM (SELECT 'stock_turn', '', lower(regexp_replace(entry, '[ \r$()/-]', '', 'g')), entry
      FROM lookups WHERE list_name = 'stock_turn'
      UNION ALL SELECT 'open_po', '', po_key, po_ref FROM open_pos
      UNION ALL SELECT 'sku_option', '', code, code FROM skus
      UNION ALL SELECT 'supplier_code', coalesce(supplier, ''), supplier_key, supplier_code
                FROM priced
      UNION ALL SELECT 'feed', supplier, lower(regexp_replace(stock_code, '[ \r$()/-]', '', 'g')),
                       stock_code
                FROM supplier_feeds WHERE feed_date = DATE '2024-07-01'
     ) AS found(check_name, supplier, match_key, raw)
WHERE match_key != ''
GROUP BY 1, 2, 3
HAVING row_count > 1
