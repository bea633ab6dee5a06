-- needs: read_workbook_cells, read_filing_index
SELECT c.path, c.cik, c.accession, f.form, c.statement, c.report_year, c.row_idx, c.col_idx, c.text
FROM read_workbook_cells c LEFT JOIN read_filing_index f ON f.cik = c.cik AND f.accession = c.accession
