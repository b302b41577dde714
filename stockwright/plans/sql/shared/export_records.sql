-- uses: csv_rows
SELECT download_id, record_no, fetched_at, len(fields) = len(headers) AS is_whole,
       try_strptime(regexp_extract(url, 'catalogue-(\d\d-\d\d-\d{4})\.csv$', 1),
                    '%d-%m-%Y')::DATE AS export_date,
       fields[list_position(headers, 'Code')] AS code,
       fields[list_position(headers, 'Product Name')] AS product_name,
       [fields[list_position(headers, title)] FOR title IN ['Retail', 'Cost', 'SOH']] AS texts,
       [try_cast(regexp_extract(text, '^-?\d+(\.\d+)?$') AS DOUBLE) FOR text IN texts] AS numbers,
       numbers[1] AS retail_price, numbers[2] AS cost_price, numbers[3] AS soh,
       fields[list_position(headers, 'Special Start')] AS start_text,
       try_strptime(regexp_extract(start_text, '^(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})$'),
                    ['%Y-%m-%d', '%d/%m/%Y'])::DATE AS special_start
FROM csv_rows
WHERE kind = 'catalogue'
