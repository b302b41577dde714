WITH checks AS (
    SELECT generate_series AS checked_at
    FROM generate_series(TIMESTAMP '2024-07-02 04:00', TIMESTAMP '2024-07-02 06:00', INTERVAL 10 MINUTE)
    UNION SELECT TIMESTAMP '2024-07-02 12:00'),
datasets AS (
    SELECT unnest(['sales_orders', 'purchase_orders', 'product_options', 'branch_stock', 'kits'])
        AS dataset),
landings AS MATERIALIZED (
    SELECT dataset, landed_at, file_id, string_split(path, '/')[2]::INT AS number,
           CASE WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)::INT END AS record_count
    FROM landed_files SEMI JOIN datasets USING (dataset)
    WHERE regexp_full_match(path, 'exports/(0|[1-9][0-9]{0,8})/' || dataset || '-02-07-2024\.json')),
seen AS (
    SELECT checked_at, dataset, number // 10000 AS pull_no, number % 10000 AS page_no, file_id,
           record_count
    FROM checks JOIN landings ON landed_at <= checked_at
    QUALIFY row_number() OVER (
        PARTITION BY checked_at, dataset, number ORDER BY landed_at DESC, file_id DESC) = 1),
expected AS (
    SELECT checked_at, dataset, pull_no,
           unnest(generate_series(0, coalesce(
               min(page_no) FILTER (record_count = 0), max(page_no) + 1, 0)))::INT AS page_no
    FROM (FROM seen UNION ALL BY NAME SELECT *, 0 AS pull_no FROM checks, datasets)
    GROUP BY 1, 2, 3)
SELECT checked_at, dataset, pull_no, page_no,
       CASE WHEN file_id IS NULL THEN 'missing' WHEN record_count IS NULL THEN 'broken'
            WHEN record_count = 0 THEN 'end' ELSE 'ok' END AS state,
       record_count,
       bool_and(record_count IS NOT NULL) OVER (PARTITION BY checked_at, dataset, pull_no)
           AS pull_complete
FROM expected LEFT JOIN seen USING (checked_at, dataset, pull_no, page_no)
