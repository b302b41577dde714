SELECT try_cast(regexp_extract(trim(style_code, ' '), '^-?\d+(\.\d+)?$') AS DOUBLE) AS style_number,
       brand, item_code, item_name, qty, received_at
FROM po_lines LEFT JOIN products ON code = item_code
WHERE qty > 0 AND received_at > TIMESTAMP '2024-06-23 12:00'
