-- needs:
SELECT w.path, y.report_year
FROM (SELECT DISTINCT path FROM workbook_sheets WHERE status = 'ok') w
LEFT JOIN (
  SELECT path, report_year FROM (
    SELECT path, CAST(regexp_extract(text, '([0-9]{4})', 1) AS INTEGER) AS report_year,
           row_number() OVER (PARTITION BY path ORDER BY col_idx, row_idx) AS rn
    FROM sheet_cells
    WHERE sheet_idx = 0 AND row_idx <= 1 AND regexp_matches(text, '[0-9]{4}')
  ) WHERE rn = 1
) y USING (path)
