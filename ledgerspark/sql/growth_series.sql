-- needs: revenue_series
SELECT cik, fiscal_year, revenue,
       CASE WHEN prev IS NULL OR prev = 0 OR revenue IS NULL THEN NULL ELSE revenue / prev - 1 END AS growth
FROM (
  SELECT cik, fiscal_year, revenue, lag(revenue) OVER (PARTITION BY cik ORDER BY fiscal_year) AS prev
  FROM (SELECT cik, fiscal_year,
               last_value(revenue IGNORE NULLS) OVER (PARTITION BY cik ORDER BY fiscal_year
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS revenue
        FROM revenue_series)
)
