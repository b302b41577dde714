WITH lines AS (
    SELECT supplier, received_at,
           epoch(coalesce(received_at, TIMESTAMP '2024-07-01 12:00') - created_at) / 86400 AS days
    FROM po_lines JOIN products ON code = item_code
    WHERE qty > 0 AND created_at IS NOT NULL AND supplier IS NOT NULL),
delivered AS (
    SELECT supplier, count(*) AS delivered_lines, avg(days) AS mean_days,
           list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
           list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
    FROM lines WHERE received_at IS NOT NULL AND days >= 0 GROUP BY 1)
SELECT delivered.*, count(days) AS open_lines, count(*) FILTER (days > p90_days) AS overdue_lines
FROM delivered LEFT JOIN (FROM lines WHERE received_at IS NULL) USING (supplier)
GROUP BY ALL
