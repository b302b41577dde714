-- uses: priced
SELECT *,
       (SELECT min(turn_months) FROM lookups
        WHERE list_name = 'stock_turn' AND brand_key != ''
          AND lower(regexp_replace(entry, '[ \r$()/-]', '', 'g')) = brand_key) AS turn,
       (SELECT min(detail) FROM lookups
        WHERE list_name = 'supplier_type' AND entry = supplier) AS supplier_type,
       (stock_avail > 0 OR special_days = 999) AND code != 'miscitem'
           AND brand IS DISTINCT FROM 'Packaging' AS is_clearable
FROM priced
WHERE NOT regexp_matches(coalesce(product_name, ''),
                         'Demo|demo|DEMO|rental|Rental|RENTAL|RENTL|misc|Misc|MISC|Shipping')
