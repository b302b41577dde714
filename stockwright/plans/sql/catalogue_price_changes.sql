-- uses: export_prices
SELECT old.code, if(new.code IS NULL, 'withdrawn', 'repriced') AS change_kind,
       old.retail_price AS old_retail, new.retail_price AS new_retail,
       old.cost_price AS old_cost, new.cost_price AS new_cost
FROM export_prices old LEFT JOIN products new ON new.code = old.code
WHERE export_date = DATE '2024-06-30'
  AND (old_retail IS DISTINCT FROM new_retail OR old_cost IS DISTINCT FROM new_cost)
