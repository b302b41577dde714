SELECT coalesce(branch, '') AS branch, item_code, count(*) AS line_estimate,
       (sum(count(*)) OVER (PARTITION BY coalesce(so_lines.branch, '')))::BIGINT AS branch_lines
FROM so_lines
WHERE qty > 0 AND item_code IS NOT NULL
GROUP BY 1, 2
QUALIFY line_estimate * 1000 >= branch_lines
