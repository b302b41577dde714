SELECT code, soh,
       coalesce(sum(units) FILTER (age <= 30), 0) AS units_30,
       coalesce(sum(units) FILTER (age BETWEEN 31 AND 90), 0) AS units_90,
       coalesce(sum(units) FILTER (age BETWEEN 91 AND 180), 0) AS units_180,
       coalesce(sum(units) FILTER (age > 180), 0) AS units_older,
       soh - sum(units) AS units_untraced,
       sum(units * age) / nullif(sum(units), 0) AS mean_age,
       coalesce(cost_price, 0) * (units_older + units_untraced) AS aged_value
FROM (SELECT code, soh, cost_price,
             (epoch_us(TIMESTAMP '2024-07-01 12:00:00') - epoch_us(received_at)) // 86400000000 AS age,
             soh + qty - sum(qty) OVER (
                 PARTITION BY code ORDER BY received_at DESC ROWS UNBOUNDED PRECEDING) AS unassigned,
             greatest(least(qty, unassigned), 0) AS units
      FROM products LEFT JOIN po_lines
           ON item_code = code AND qty > 0 AND received_at <= TIMESTAMP '2024-07-01 12:00:00'
      WHERE soh > 0)
GROUP BY code, soh, cost_price
