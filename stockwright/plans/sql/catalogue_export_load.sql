-- uses: export_records
SELECT download_id, record_no, export_date, code, product_name, retail_price, cost_price, soh,
       special_start,
       CASE WHEN NOT is_whole THEN 'field_count'
            WHEN code IS NULL THEN 'no_code'
            WHEN list_count(numbers) < list_count(texts) THEN 'bad_number'
            WHEN start_text IS NOT NULL AND special_start IS NULL THEN 'bad_date' END AS problem
FROM export_records
