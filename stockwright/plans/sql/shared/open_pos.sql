SELECT *, nullif(lower(regexp_replace(po_ref, '[ \t\r$()/-]', '', 'g')), '') AS po_key,
       arrival_eta::DATE AS arrival_date
FROM purchase_orders
WHERE status = 'APPROVED' AND received_at IS NULL
