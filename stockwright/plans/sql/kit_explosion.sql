-- uses: kit_parts
WITH RECURSIVE links AS (
    FROM kit_parts WHERE kit_code IS NOT NULL AND component_code IS NOT NULL AND qty > 0),
paths AS (
    SELECT kit_code, component_code AS tip, qty, [kit_code] AS visited FROM links
    UNION ALL
    SELECT p.kit_code, l.component_code, p.qty * l.qty, list_append(visited, tip)
    FROM paths p JOIN links l ON l.kit_code = tip
    WHERE NOT list_contains(visited, tip)),
looping AS (SELECT DISTINCT kit_code FROM paths WHERE list_contains(visited, tip))
SELECT kit_code, tip AS leaf_code, sum(qty) AS qty, max(len(visited))::INT AS depth,
       false AS has_cycle
FROM paths
WHERE kit_code NOT IN (FROM looping) AND tip NOT IN (SELECT kit_code FROM links)
GROUP BY 1, 2
UNION ALL
SELECT kit_code, NULL, NULL, NULL, true FROM looping
