SELECT kit_id, component_no, product.code AS kit_code, product.kit_name,
       entry.code AS component_code, entry.item_name AS component_name, entry.qty
FROM (SELECT *, unnest(product.components) AS entry,
             generate_subscripts(product.components, 1)::INT AS component_no
      FROM kits)
