-- uses: stocked, periods
SELECT code, supplier, supplier_type,
       99999 + dense_rank() OVER (ORDER BY supplier_type NULLS LAST, supplier NULLS LAST)
           AS po_number,
       'PO-' || po_number AS po_ref,
       'PO - ' || left(supplier, 3) || right(supplier, 3) || '-010724' AS short_ref
FROM stocked JOIN periods USING (code)
WHERE b1 + b2 + b3 > 0 AND code != 'miscitem'
