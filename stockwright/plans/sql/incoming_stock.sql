-- uses: on_order
SELECT * FROM on_order
