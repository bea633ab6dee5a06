-- needs: merge_last
WITH rows AS (
  SELECT cik, account, occurrence, fiscal_year,
         CAST(dense_rank() OVER (PARTITION BY cik ORDER BY row_idx) AS INTEGER) AS line_no, amount
  FROM merge_last WHERE statement = 'income' AND form = '10-K'
), rev AS (
  SELECT cik, fiscal_year, amount AS revenue FROM rows
  WHERE occurrence = 1 AND account IN ('Revenue', 'Net sales')
  QUALIFY row_number() OVER (PARTITION BY cik, fiscal_year ORDER BY CASE account WHEN 'Revenue' THEN 0 ELSE 1 END) = 1
), filled AS (
  SELECT cik, fiscal_year,
         last_value(revenue IGNORE NULLS) OVER (PARTITION BY cik ORDER BY fiscal_year
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS revenue
  FROM rev
), growth AS (
  SELECT cik, fiscal_year,
         CASE WHEN prev IS NULL OR prev = 0 OR revenue IS NULL THEN NULL ELSE revenue / prev - 1 END AS growth
  FROM (SELECT *, lag(revenue) OVER (PARTITION BY cik ORDER BY fiscal_year) AS prev FROM filled)
), line AS (
  SELECT cik, line_no FROM rows
  WHERE occurrence = 1 AND account IN ('Revenue', 'Net sales')
  QUALIFY row_number() OVER (PARTITION BY cik ORDER BY CASE account WHEN 'Revenue' THEN 0 ELSE 1 END) = 1
)
SELECT s.cik, s.account, s.occurrence, s.fiscal_year,
       CASE WHEN s.line_no > l.line_no THEN s.line_no + 1 ELSE s.line_no END AS line_no, s.amount
FROM rows s LEFT JOIN line l USING (cik)
UNION ALL
SELECT y.cik, 'Growth rate', 1, y.fiscal_year, l.line_no + 1, g.growth
FROM (SELECT DISTINCT cik, fiscal_year FROM rows) y
JOIN line l USING (cik)
LEFT JOIN growth g USING (cik, fiscal_year)
