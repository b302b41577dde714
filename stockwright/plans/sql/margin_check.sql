-- uses: priced
SELECT code, special_end, ends_in AS special_ends_in,
       if(on_special, 'Current Special', 'No Special') AS special_status,
       1 + floor(epoch(scan_end - TIMESTAMP '2024-07-01 12:00') / 86400)::INT AS scan_ends_in,
       if(scan_ends_in > 0, 'Current Scan', 'No Scan') AS scan_status,
       cost AS rrc, 1 - cost / (nullif(price, 0) / 1.15) AS advertised_margin
FROM priced
