-- uses: stock_records
SELECT code, branch_id, coalesce(pulled.available, stored.available) AS available,
       CASE WHEN pulled.available IS NULL THEN 'kept'
            WHEN stored.available IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
       fetched_at AS updated_at
FROM (SELECT code, branch_id, coalesce(sum(available), 0) AS available
      FROM branch_stock WHERE code IS NOT NULL GROUP BY 1, 2) stored
FULL JOIN (SELECT DISTINCT ON (code, branch_id) * FROM stock_records WHERE problem IS NULL
           ORDER BY fetched_at DESC, download_id DESC, record_no DESC) pulled
    USING (code, branch_id)
