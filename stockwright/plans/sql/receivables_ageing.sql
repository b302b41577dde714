-- uses: clean_orders
SELECT coalesce(company, '') AS company, count(*) AS order_count, sum(debt) AS owed,
       sum(if(age <= 30, debt, 0)) AS owed_30,
       sum(if(age BETWEEN 31 AND 90, debt, 0)) AS owed_90,
       sum(if(age BETWEEN 91 AND 180, debt, 0)) AS owed_180,
       sum(if(age > 180, debt, 0)) AS owed_older,
       sum(if(age IS NULL, debt, 0)) AS owed_undated
FROM (SELECT company, total_incl * (100 - paid_pct) / 100 AS debt,
             DATE '2024-07-01' - times[1]::DATE AS age
      FROM clean_orders WHERE is_unpaid)
GROUP BY 1
