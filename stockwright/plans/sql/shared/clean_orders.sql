SELECT *,
       lower(regexp_replace(regexp_replace(status_html, '</?font[^>]*>', '', 'g'),
                            '[/\t]', '', 'g')) AS status,
       regexp_replace(regexp_extract(paid_html, '(?s)PAID:(.*?)%', 1), '[ -]', '', 'g') AS paid,
       coalesce(try_cast(regexp_extract(paid, '^\d+(\.\d+)?$') AS DOUBLE), 0) AS paid_pct,
       [try_strptime(
            regexp_extract(trim(text, ' '),
                '^(\d\d/\d\d/\d{4} \d\d:\d\d|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|\d\d-\d\d-\d{4})$'),
            ['%d/%m/%Y %H:%M', '%d-%m-%Y', '%Y-%m-%d %H:%M:%S'])
        FOR text IN [created_text, dispatched_text]] AS times,
       paid_pct < 100 AND total_incl > 0 AND invoice IS DISTINCT FROM 'Imported' AS is_unpaid
FROM order_list
