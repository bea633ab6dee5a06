-- needs: label_periods
SELECT * FROM label_periods
WHERE NOT (account = 'Income Statement [Abstract]' AND occurrence = 1)
