-- needs: merge_input
SELECT cik, form, statement, account, occurrence,
       row_number() OVER (PARTITION BY cik, form, statement
                          ORDER BY report_year, accession, row_idx, account, occurrence) AS line_no
FROM (SELECT cik, form, statement, account, occurrence, report_year, accession, row_idx FROM merge_input
      QUALIFY row_number() OVER (PARTITION BY cik, form, statement, account, occurrence
                                 ORDER BY report_year, accession, row_idx) = 1)
