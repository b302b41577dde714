-- uses: stocked
WITH RECURSIVE medians AS (
    SELECT supplier, list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days
    FROM (SELECT supplier, epoch(received_at - created_at) / 86400 AS days
          FROM po_lines JOIN products ON code = item_code WHERE qty > 0)
    WHERE days >= 0 GROUP BY 1),
reviews AS (
    SELECT range AS review, TIMESTAMP '2023-10-02 12:00' + to_days(7 * range::INT) AS held_at
    FROM range(39)),
sums AS (
    SELECT item_code AS code, review,
           coalesce(sum(qty) FILTER (age BETWEEN 0 AND 30), 0) AS b1,
           coalesce(sum(qty) FILTER (age BETWEEN 31 AND 90), 0) AS b2,
           coalesce(sum(qty) FILTER (age BETWEEN 91 AND 180), 0) AS b3,
           sum(qty) FILTER (qty > 0 AND age BETWEEN -7 AND -1) AS demand
    FROM (SELECT *, floor(epoch(held_at - created_at) / 86400) AS age FROM so_lines, reviews)
    GROUP BY ALL),
weeks AS MATERIALIZED (
    SELECT code, review, greatest(ceil(median_days / 7), 1)::INT AS lead_weeks,
           coalesce(demand, 0) AS demand,
           greatest(0, IF(b1 + b2 + b3 > 0,
               ceil(round_even((b1 * 0.5 + b2 * 0.3 + b3 * 0.2) * 100, 0) / 100 * turn), 0)) AS target
    FROM stocked LEFT JOIN medians USING (supplier) CROSS JOIN reviews
    LEFT JOIN sums USING (code, review)
    WHERE turn IS NOT NULL AND code != 'miscitem'),
-- Here stock is what a review has to serve with, and orders lists what each review has ordered.
replay AS (
    SELECT code, review, lead_weeks, demand, target AS stock, [0::DOUBLE] AS orders
    FROM weeks WHERE review = 0
    UNION ALL
    SELECT w.code, w.review, w.lead_weeks, w.demand,
           greatest(r.stock - r.demand, 0) + coalesce(r.orders[-w.lead_weeks], 0) AS on_shelf,
           list_append(r.orders, greatest(0, w.target - on_shelf
               - coalesce(list_sum(list_reverse(r.orders)[:w.lead_weeks - 1]), 0)))
    FROM replay r JOIN weeks w ON w.code = r.code AND w.review = r.review + 1)
SELECT code, lead_weeks, sum(demand) AS demand_units, sum(least(stock, demand)) AS served_units,
       sum(orders[-1]) AS ordered_units, (count(*) FILTER (stock < demand))::INT AS short_weeks,
       avg(greatest(stock - demand, 0)) AS mean_stock
FROM replay
GROUP BY ALL
