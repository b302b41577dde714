SELECT dataset,
       coalesce(
           try_strptime(regexp_extract(path, '-(\d\d-\d\d-\d{4})\.(csv|json)$', 1), '%d-%m-%Y'),
           landed_at)::DATE AS filed_on,
       count(*) AS file_count, max(landed_at) AS last_landed_at
FROM landed_files
GROUP BY ALL
