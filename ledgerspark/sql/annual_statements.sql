-- needs: fill_missing
SELECT cik, statement, account, occurrence, fiscal_year, line_no, amount, is_filled
FROM fill_missing
WHERE form = '10-K'
