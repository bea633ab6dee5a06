-- needs: merge_input, first_report_rows, first_year_winners
SELECT r.cik, r.form, r.statement, r.row_idx, r.account, r.occurrence, w.fiscal_year, m.amount
FROM first_report_rows r
JOIN first_year_winners w USING (cik, form, statement)
LEFT JOIN merge_input m
  ON m.cik = r.cik AND m.form = r.form AND m.statement = r.statement AND m.row_idx = r.row_idx
 AND m.fiscal_year = w.fiscal_year AND m.report_year = w.report_year AND m.accession = w.accession
