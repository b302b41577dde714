SELECT code, sum(if(branch_id = 3, available, 0)) AS sat_stock,
       sum(if(branch_id = 5, available, 0)) AS main_stock
FROM branch_stock
WHERE available > 0 AND branch_id IN (3, 5) AND code IS NOT NULL
GROUP BY 1
