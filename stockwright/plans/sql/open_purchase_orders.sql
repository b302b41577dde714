-- uses: open_pos
SELECT po_id, po_ref, po_key, stage, arrival_eta, coalesce(len(line_items), 0)::INT AS line_count,
       coalesce(list_sum([line.qty FOR line IN line_items IF line.qty > 0]), 0) AS ordered_qty
FROM open_pos
