-- uses: priced, plain_pages
WITH blocks AS (
    SELECT download_id, unnest(found) AS block, generate_subscripts(found, 1)::INT AS position
    FROM (SELECT download_id,
                 regexp_extract_all(page, '(?s)[ "]main-body[ "].*?(</p></div>|$)') AS found
          FROM plain_pages WHERE kind = 'watch'))
SELECT download_id, coalesce(position, 0) AS block_no, code,
       trim(regexp_extract_all(block, '[ "]mb-2">([^<]*)', 1)[1], E' \t\r\n') AS rival_name,
       try_cast(regexp_extract(
           regexp_replace(regexp_extract(block, '[ "'']price-with-cents[ "''][^>]*>([^<]*)', 1),
                          '[\s$,()/-]', '', 'g'),
           '^\d+(\.\d+)?$') AS DOUBLE) AS rival_price,
       round_even(price * 100, 0) / 100 AS current_price,
       round_even(cost * 100, 0) / 100 AS rrc,
       round_even((current_price - rival_price) * 100, 0) / 100 AS cheaper_by,
       round_even((1 - rrc / (nullif(rival_price, 0) / 1.15)) * 100, 0) / 100 AS rival_margin
FROM downloads JOIN priced ON code = watch_code LEFT JOIN blocks USING (download_id)
WHERE kind = 'watch'
