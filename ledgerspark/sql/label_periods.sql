-- needs: read_workbook_cells, read_filing_index, column_years, repeated_year_sheets, account_rows
SELECT c.path, c.cik, c.accession, f.form, c.statement, c.report_year, c.row_idx,
       r.account, r.occurrence, k.fiscal_year, c.text AS amount_text
FROM read_workbook_cells c
JOIN account_rows r ON r.path = c.path AND r.statement = c.statement AND r.row_idx = c.row_idx
JOIN column_years k ON k.path = c.path AND k.statement = c.statement AND k.col_idx = c.col_idx
LEFT JOIN read_filing_index f ON f.cik = c.cik AND f.accession = c.accession
WHERE k.fiscal_year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM repeated_year_sheets x WHERE x.path = c.path AND x.statement = c.statement)
