SELECT o.* EXCLUDE (line), line.*,
       line.qty - line.qty_shipped - line.holding_qty AS bo_qty,
       nullif(lower(regexp_replace(line.option2, '[ \t\r$()/-]', '', 'g')), '') AS po_key,
       coalesce(stage IN ('Awaiting Supplier (PO Pending)', 'Awaiting Supplier (Existing PO)',
                          'Backorder'), false) AS is_backorder
FROM (SELECT * EXCLUDE (line_items), unnest(line_items) AS line,
             generate_subscripts(line_items, 1)::INT AS line_no
      FROM sales_orders) o
