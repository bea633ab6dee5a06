-- needs: merge_statements, statement_labels
SELECT l.cik, l.form, l.statement, l.account, l.occurrence, y.fiscal_year, l.line_no,
       coalesce(m.amount, 0.0) AS amount, m.amount IS NULL AS is_filled
FROM statement_labels l
JOIN (SELECT DISTINCT cik, form, statement, fiscal_year FROM merge_statements) y USING (cik, form, statement)
LEFT JOIN merge_statements m
  ON m.cik = l.cik AND m.form = l.form AND m.statement = l.statement AND m.account = l.account
 AND m.occurrence = l.occurrence AND m.fiscal_year = y.fiscal_year
