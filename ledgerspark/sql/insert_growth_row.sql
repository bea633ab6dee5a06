-- needs: formatted_statement, growth_series
SELECT s.cik, s.account, s.occurrence, s.fiscal_year,
       CASE WHEN s.line_no > r.line_no THEN s.line_no + 1 ELSE s.line_no END AS line_no,
       s.amount, s.is_filled
FROM formatted_statement s
LEFT JOIN (SELECT cik, line_no FROM formatted_statement
           WHERE occurrence = 1 AND account IN ('Revenue', 'Net sales')
           QUALIFY row_number() OVER (PARTITION BY cik ORDER BY CASE account WHEN 'Revenue' THEN 0 ELSE 1 END) = 1) r
  USING (cik)
UNION ALL
SELECT y.cik, 'Growth rate', 1, y.fiscal_year, r.line_no + 1, g.growth, false
FROM (SELECT DISTINCT cik, fiscal_year FROM formatted_statement) y
JOIN (SELECT cik, line_no FROM formatted_statement
      WHERE occurrence = 1 AND account IN ('Revenue', 'Net sales')
      QUALIFY row_number() OVER (PARTITION BY cik ORDER BY CASE account WHEN 'Revenue' THEN 0 ELSE 1 END) = 1) r
  USING (cik)
LEFT JOIN growth_series g USING (cik, fiscal_year)
