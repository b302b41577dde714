-- uses: kit_parts
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_code) AS baskets
    FROM (SELECT DISTINCT order_ref, item_code FROM so_lines
          WHERE qty > 0 AND item_code != 'miscitem'))
SELECT *,
       pair_orders * (SELECT count(DISTINCT order_ref) FROM members) / (orders_a * orders_b) AS lift,
       EXISTS (FROM kit_parts a JOIN kit_parts b USING (kit_id)
               WHERE a.component_code = item_a AND b.component_code = item_b) AS in_kit
FROM (SELECT a.item_code AS item_a, b.item_code AS item_b, count(*) AS pair_orders,
             a.baskets AS orders_a, b.baskets AS orders_b
      FROM members a JOIN members b USING (order_ref)
      WHERE a.item_code < b.item_code
      GROUP BY ALL HAVING pair_orders >= 3)
