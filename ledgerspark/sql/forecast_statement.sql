-- needs: formatted_statement, forecast_accounts
SELECT cik, account, occurrence, fiscal_year, line_no, amount, is_filled, false AS is_forecast
FROM formatted_statement
UNION ALL
SELECT a.cik, a.account, a.occurrence, a.fiscal_year, l.line_no, a.amount, false, true
FROM forecast_accounts a
JOIN (SELECT DISTINCT cik, account, occurrence, line_no FROM formatted_statement) l
  USING (cik, account, occurrence)
