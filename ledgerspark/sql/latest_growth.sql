-- needs: growth_series
SELECT cik, fiscal_year AS last_year, growth
FROM growth_series
QUALIFY row_number() OVER (PARTITION BY cik ORDER BY fiscal_year DESC) = 1
