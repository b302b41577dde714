-- uses: clean_orders
SELECT order_ref, stage, total_incl, status, paid_pct,
       times[1] AS created_at, times[2] AS dispatched_at,
       coalesce(trim(created_text, ' '), '') != '' AND created_at IS NULL
           OR coalesce(trim(dispatched_text, ' '), '') != '' AND dispatched_at IS NULL AS bad_date
FROM clean_orders
