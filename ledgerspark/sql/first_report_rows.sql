-- needs: merge_input
SELECT DISTINCT m.cik, m.form, m.statement, m.row_idx, m.account, m.occurrence
FROM merge_input m
JOIN (SELECT cik, form, statement, report_year, accession FROM (
        SELECT DISTINCT cik, form, statement, report_year, accession FROM merge_input) x
      QUALIFY row_number() OVER (PARTITION BY cik, form, statement ORDER BY report_year, accession) = 1) f
  USING (cik, form, statement, report_year, accession)
