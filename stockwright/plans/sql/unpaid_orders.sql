-- uses: clean_orders
SELECT *
FROM (SELECT order_ref,
             if(company IN (SELECT entry FROM lookups WHERE list_name = 'wholesaler'),
                'wholesaler', 'other') AS segment,
             company, stage, status, total_incl, paid_pct,
             (SELECT sum(coalesce(s.qty_moved, 0)) FROM so_lines s
              WHERE s.order_ref = o.order_ref) AS qty_moved
      FROM clean_orders o WHERE is_unpaid)
WHERE segment = 'wholesaler' OR stage IS DISTINCT FROM 'New'
