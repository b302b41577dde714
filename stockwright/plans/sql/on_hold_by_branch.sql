-- uses: order_lines
SELECT order_id, line_no, holder AS branch_id,
       (SELECT min(entry) FROM lookups l
        WHERE list_name = 'branch' AND l.branch_id = holder) AS branch_name,
       order_ref, first_name, last_name, company, code, item_name, holding_qty, line_comments
FROM (SELECT *, if(distribution_branch_id = 0, branch_id, distribution_branch_id) AS holder
      FROM order_lines)
WHERE holding_qty > 0 AND dispatched_at IS NULL
