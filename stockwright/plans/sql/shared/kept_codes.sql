-- uses: table_rows
SELECT DISTINCT line.cells[list_position(header.cells, 'Code')] AS code
FROM table_rows header JOIN table_rows line USING (download_id)
WHERE header.kind = 'sheet' AND header.row_index = 2 AND line.row_index > 2 AND code != ''
