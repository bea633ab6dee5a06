-- needs: column_years
SELECT DISTINCT path, statement
FROM column_years
WHERE fiscal_year IS NOT NULL
GROUP BY path, statement, fiscal_year
HAVING count(*) > 1
