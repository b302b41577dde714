-- uses: priced
WITH RECURSIVE links AS (
    SELECT a.code, b.code AS other FROM priced a JOIN priced b USING (comparison_name)
    WHERE comparison_name != ''
    UNION SELECT a.code, b.code FROM priced a JOIN priced b USING (competitor_url)
    WHERE competitor_url != ''
    UNION SELECT a.code, b.code FROM priced a JOIN priced b USING (supplier, supplier_key)),
reached AS (
    FROM links
    UNION SELECT r.code, l.other FROM reached r JOIN links l ON l.code = r.other)
SELECT reached.code, min(other) AS group_code, count(*) AS group_size, sum(soh) AS group_soh
FROM reached JOIN priced ON priced.code = other
GROUP BY 1
HAVING group_size > 1
