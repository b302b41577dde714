SELECT item_code, revenue, row_number() OVER ranking AS sales_rank,
       sum(revenue) OVER ranking / sum(revenue) OVER () AS running_share,
       CASE WHEN sum(revenue) OVER ranking - revenue < 0.8 * sum(revenue) OVER () THEN 'A'
            WHEN sum(revenue) OVER ranking - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT item_code, round(sum(unit_price * qty), 2) AS revenue
      FROM so_lines
      WHERE created_at > TIMESTAMP '2024-01-02 12:00' AND item_code != 'miscitem'
      GROUP BY 1 HAVING revenue > 0)
WINDOW ranking AS (ORDER BY revenue DESC, item_code)
