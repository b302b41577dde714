-- uses: csv_rows, priced
SELECT download_id, record_no, sku, form.product_name, count(code) AS match_count,
       if(match_count = 1, max(incoming), NULL) AS incoming_qty,
       if(match_count = 1, max(soh), NULL) AS stock_qty
FROM (SELECT download_id, record_no, fields[list_position(headers, 'SKU')] AS sku,
             fields[list_position(headers, 'Product name')] AS product_name
      FROM csv_rows WHERE kind = 'template') form
LEFT JOIN (FROM priced WHERE lower(regexp_replace(brand, '[ \r\n()/-]', '', 'g')) = 'skavorin')
       ON supplier_code = sku
GROUP BY 1, 2, 3, 4
