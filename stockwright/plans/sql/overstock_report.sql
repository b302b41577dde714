-- uses: excess
SELECT code, brand, monthly_sales, cover, turn_months, qty_to_clear, qty_to_clear_simple FROM excess
