-- uses: plain_pages
SELECT download_id, kind, url, fetched_at,
       if(kind = 'product', regexp_extract_all(page, '<h1[^>]*>([^<]*)', 1),
          regexp_extract_all(page, '<div class="h1[ "][^>]*>([^<]*)', 1))[1] AS name,
       regexp_extract_all(page, '[ "'']price-with-cents[ "''][^>]*>([^<]*)', 1)[1] AS price_text,
       regexp_extract_all(page, '[ "]text-nowrap">([^<]*)', 1) AS labels,
       regexp_extract_all(page, '"mt-3 shipping-indent">[^<]*<span>([^<]*)', 1)[1] AS stock,
       try_cast(regexp_extract(regexp_replace(price_text, '[\s$,()/-]', '', 'g'),
                               '^\d+(\.\d+)?$') AS DOUBLE) AS price,
       CASE WHEN page IS NULL THEN 'no_body'
            WHEN name IS NULL THEN 'no_name'
            WHEN price_text IS NULL THEN 'no_price'
            WHEN len(labels) < 2 THEN 'no_sku'
            WHEN stock IS NULL THEN 'no_stock' END AS problem
FROM plain_pages
WHERE kind IN ('product', 'campaign')
