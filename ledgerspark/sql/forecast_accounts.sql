-- needs: formatted_statement, latest_growth
SELECT cik, account, occurrence, fiscal_year, amount
FROM (
  WITH RECURSIVE proj(cik, account, occurrence, k, fiscal_year, amount, f) AS (
    SELECT s.cik, s.account, s.occurrence, 0, s.fiscal_year, s.amount, 1 + g.growth
    FROM formatted_statement s
    JOIN (SELECT cik, max(fiscal_year) AS y FROM formatted_statement GROUP BY cik) m
      ON m.cik = s.cik AND m.y = s.fiscal_year
    LEFT JOIN latest_growth g ON g.cik = s.cik
    UNION ALL
    SELECT cik, account, occurrence, k + 1, fiscal_year + 1,
           CASE WHEN f IS NULL OR amount IS NULL THEN NULL
                WHEN isnan(amount * f) OR abs(amount * f) >= 4503599627370496 THEN amount * f
                ELSE ceil(amount * f) + 0.0 END,
           f
    FROM proj WHERE k < 5
  )
  SELECT * FROM proj WHERE k >= 1
)
