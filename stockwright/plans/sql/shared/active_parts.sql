-- uses: kit_parts, priced
SELECT kit_parts.*, item, kit
FROM kit_parts
JOIN priced kit ON kit.code = kit_code
JOIN priced item ON item.code = component_code
WHERE kit_name IS NOT NULL
  AND NOT EXISTS (FROM lookups WHERE list_name = 'kit_exclusion' AND entry = kit_code)
