-- uses: stocked, periods
SELECT code, supplier, supplier_type,
       b1 AS sales_30, b1 + b2 AS sales_90, b1 + b2 + b3 AS sales_180,
       sales_30 - stock_avail - incoming AS need_1m,
       sales_90 - stock_avail - incoming AS need_3m,
       sales_180 - stock_avail - incoming AS need_6m,
       round_even((b1 * 0.5 + b2 * 0.3 + b3 * 0.2) * 100, 0) / 100 AS monthly_sales,
       ceil(monthly_sales * turn)::BIGINT AS turn_qty
FROM stocked JOIN periods USING (code)
WHERE sales_180 > 0 AND code != 'miscitem'
