-- needs: merge_input, first_year_winners, statement_labels
SELECT w.cik, w.form, w.statement, l.account, l.occurrence, w.fiscal_year, n.line_no, m.amount
FROM first_year_winners w
JOIN (SELECT DISTINCT cik, form, statement, report_year, accession, account, occurrence FROM merge_input) l
  USING (cik, form, statement, report_year, accession)
JOIN statement_labels n USING (cik, form, statement, account, occurrence)
LEFT JOIN merge_input m
  ON m.cik = w.cik AND m.form = w.form AND m.statement = w.statement AND m.account = l.account
 AND m.occurrence = l.occurrence AND m.fiscal_year = w.fiscal_year
 AND m.report_year = w.report_year AND m.accession = w.accession
