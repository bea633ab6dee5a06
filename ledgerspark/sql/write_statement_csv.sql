-- needs: stored_cells
SELECT cik, accession, form, statement, report_year, row_idx, col_idx, text FROM stored_cells
