-- needs: read_workbook_cells, report_urls
SELECT c.cik, c.accession, '10-K' AS form, c.statement, c.report_year, c.row_idx, c.col_idx, c.text
FROM read_workbook_cells c
WHERE c.path IN (SELECT path FROM report_urls WHERE landed)
