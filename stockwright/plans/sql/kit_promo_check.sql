-- uses: active_parts
SELECT DISTINCT kit_code, kit_name, item.name_promo AS component_promo,
       item.description_promo AS promo_description, kit.name_promo AS kit_promo
FROM active_parts
WHERE item.name_promo != ''
