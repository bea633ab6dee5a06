-- needs: classify_sheets, report_year
SELECT k.path, k.cik, k.accession, k.statement, y.report_year, k.sheet_idx, c.row_idx, c.col_idx, c.text
FROM classify_sheets k
JOIN sheet_cells c ON c.path = k.path AND c.sheet_idx = k.sheet_idx
LEFT JOIN report_year y ON y.path = k.path
