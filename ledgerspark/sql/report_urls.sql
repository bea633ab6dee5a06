-- needs: find_filings
SELECT cik, accession, 'https://www.sec.gov/Archives/' || p AS url, p AS path,
       EXISTS (SELECT 1 FROM landed_files l WHERE l.path = p) AS landed
FROM (SELECT DISTINCT cik, accession,
             'edgar/data/' || CAST(cik AS VARCHAR) || '/' || replace(accession, '-', '') || '/Financial_Report.xlsx' AS p
      FROM find_filings)
