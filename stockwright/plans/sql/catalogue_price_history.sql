-- uses: export_prices
SELECT code, export_date AS valid_from,
       lead(export_date) OVER (PARTITION BY code ORDER BY export_date) AS valid_to,
       retail_price, cost_price
FROM (FROM export_prices
      QUALIFY [retail_price, cost_price] IS DISTINCT FROM
              lag([retail_price, cost_price]) OVER (PARTITION BY code ORDER BY export_date))
