-- uses: active_parts
SELECT kit_id, kit_code, count(*) AS active_count,
       count(*) FILTER (item.on_special) AS special_count,
       bool_or(kit.on_special) AS is_on_special, special_count > 0 AS should_be_on_special,
       CASE WHEN should_be_on_special AND NOT is_on_special THEN 'start'
            WHEN is_on_special AND NOT should_be_on_special THEN 'stop' ELSE 'keep' END AS advice
FROM active_parts
GROUP BY 1, 2
