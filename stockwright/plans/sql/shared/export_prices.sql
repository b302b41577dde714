-- uses: export_records
SELECT code, export_date, retail_price, cost_price
FROM export_records
WHERE is_whole AND code IS NOT NULL AND export_date IS NOT NULL
  AND retail_price IS NOT NULL AND cost_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, export_date
                           ORDER BY fetched_at DESC, download_id DESC, record_no DESC) = 1
