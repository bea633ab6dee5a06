-- needs: fill_missing
SELECT cik, account, occurrence, fiscal_year, line_no, amount, is_filled
FROM fill_missing
WHERE statement = 'income' AND form = '10-K'
