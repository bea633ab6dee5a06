-- needs: merge_input
SELECT cik, form, statement, fiscal_year, report_year, accession
FROM (SELECT DISTINCT cik, form, statement, fiscal_year, report_year, accession FROM merge_input)
QUALIFY row_number() OVER (PARTITION BY cik, form, statement, fiscal_year ORDER BY report_year, accession) = 1
