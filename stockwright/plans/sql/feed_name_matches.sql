-- uses: priced
WITH listed AS (
    SELECT DISTINCT supplier, stock_code, item_name,
           list_distinct([lower(w) FOR w IN regexp_extract_all(item_name, '[A-Za-z0-9]+')]) AS theirs
    FROM supplier_feeds WHERE feed_date = DATE '2024-07-01' AND stock_code IS NOT NULL),
unmatched AS MATERIALIZED (
    SELECT code, supplier,
           list_distinct([lower(w) FOR w IN regexp_extract_all(product_name, '[A-Za-z0-9]+')])
               AS ours
    FROM priced p
    WHERE NOT EXISTS (FROM listed l WHERE l.supplier = p.supplier
                        AND lower(regexp_replace(stock_code, '[ \r$()/-]', '', 'g')) = supplier_key))
SELECT code, supplier, stock_code, item_name,
       len(list_intersect(ours, theirs)) / nullif(len(list_distinct(ours || theirs)), 0)
           AS similarity
FROM unmatched JOIN listed USING (supplier)
WHERE similarity >= 0.8
