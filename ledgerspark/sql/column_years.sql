-- needs: read_workbook_cells, sheet_header_rows
SELECT path, statement, col_idx,
       CASE WHEN h = 1 THEN coalesce(y1, y0) ELSE y0 END AS fiscal_year
FROM (
  SELECT c.path, c.statement, c.col_idx, min(s.h) AS h,
         max(CASE WHEN c.row_idx = 0 THEN TRY_CAST(NULLIF(regexp_extract(c.text, '([0-9]{4})', 1), '') AS INTEGER) END) AS y0,
         max(CASE WHEN c.row_idx = 1 THEN TRY_CAST(NULLIF(regexp_extract(c.text, '([0-9]{4})', 1), '') AS INTEGER) END) AS y1
  FROM read_workbook_cells c JOIN sheet_header_rows s USING (path, statement)
  WHERE c.col_idx >= 1
  GROUP BY c.path, c.statement, c.col_idx
)
