-- needs: read_workbook_cells, sheet_header_rows
SELECT c.path, c.statement, c.row_idx, c.text AS account,
       row_number() OVER (PARTITION BY c.path, c.statement, c.text ORDER BY c.row_idx) AS occurrence
FROM read_workbook_cells c JOIN sheet_header_rows s USING (path, statement)
WHERE c.col_idx = 0 AND c.row_idx > s.h
