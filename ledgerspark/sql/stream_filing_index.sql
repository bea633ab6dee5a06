-- needs: read_filing_index
SELECT * FROM read_filing_index
