-- needs: formatted_statement
SELECT cik, fiscal_year, account, amount AS revenue
FROM formatted_statement
WHERE occurrence = 1 AND account IN ('Revenue', 'Net sales')
QUALIFY row_number() OVER (PARTITION BY cik, fiscal_year
                           ORDER BY is_filled, CASE account WHEN 'Revenue' THEN 0 ELSE 1 END) = 1
