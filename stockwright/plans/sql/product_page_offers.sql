-- uses: rival_pages
SELECT download_id, kind, url, trim(name, E' \t\r\n') AS offer_name, price,
       trim(replace(replace(labels[1], 'Product #', ''), '|', ''), E' \t\r\n') AS product_no,
       trim(replace(labels[2], 'SKU ', ''), E' \t\r\n') AS sku,
       trim(stock, E' \t\r\n') AS stock_text
FROM rival_pages
WHERE problem IS NULL
