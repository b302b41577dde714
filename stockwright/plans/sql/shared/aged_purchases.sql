SELECT *, floor(epoch(TIMESTAMP '2024-07-01 12:00' - created_at) / 86400)::INT AS age FROM po_lines
