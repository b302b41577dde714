-- uses: table_rows
WITH live_pages AS (
    SELECT d.shop, d.page_offset, d.download_id, header.cells AS headers
    FROM downloads d
    LEFT JOIN table_rows header ON header.download_id = d.download_id AND row_index = 1
    WHERE d.kind = 'listing' AND d.shop IS NOT NULL AND d.page_offset IS NOT NULL
    QUALIFY min(coalesce(len(headers), 0))
        OVER (PARTITION BY d.shop, d.url ORDER BY d.page_offset) >= 5)
SELECT p.shop, cells[list_position(headers, 'Product')] AS listed_name,
       try_cast(regexp_extract(
           regexp_replace(cells[list_position(headers, 'Shop price')], '[\s$,()/]', '', 'g'),
           '^-?\d+(\.\d+)?$') AS DOUBLE) AS price,
       p.page_offset, download_id, row_index - 1 AS row_no
FROM live_pages p JOIN table_rows USING (download_id)
WHERE row_index > 1 AND listed_name != ''
QUALIFY row_number()
    OVER (PARTITION BY p.shop, listed_name ORDER BY p.page_offset, download_id, row_index) = 1
