SELECT item_code AS code,
       coalesce(sum(qty) FILTER (at_satellite), 0) AS sat_sales,
       coalesce(sum(qty) FILTER (at_satellite IS NOT TRUE), 0) AS main_sales
FROM (SELECT *, branch = 'Hillside Branch' OR freight = 'Click & Collect - Hillside' AS at_satellite
      FROM so_lines)
WHERE created_at > TIMESTAMP '2024-04-02 12:00' AND item_code IS NOT NULL
GROUP BY 1
