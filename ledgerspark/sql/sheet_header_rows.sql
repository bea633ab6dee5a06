-- needs: read_workbook_cells
SELECT path, statement, CASE WHEN bool_or(row_idx = 1 AND col_idx = 0) THEN 0 ELSE 1 END AS h
FROM read_workbook_cells
GROUP BY path, statement
