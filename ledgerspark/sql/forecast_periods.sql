-- needs: formatted_statement
SELECT DISTINCT cik, fiscal_year, false AS is_forecast FROM formatted_statement
UNION ALL
SELECT cik, max(fiscal_year) + k AS fiscal_year, true AS is_forecast
FROM formatted_statement, range(1, 6) r(k)
GROUP BY cik, k
