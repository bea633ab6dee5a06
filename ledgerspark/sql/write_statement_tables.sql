-- needs: cast_amounts
SELECT cik, accession, form, statement, report_year, row_idx, account, occurrence, fiscal_year, amount
FROM cast_amounts
