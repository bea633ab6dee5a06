-- needs: read_companies
SELECT * FROM read_companies
