-- needs: write_statement_csv
SELECT * FROM write_statement_csv
