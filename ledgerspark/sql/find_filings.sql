-- needs: read_filing_index
SELECT g.entry_pos, g.ticker, f.cik, f.accession, f.form, f.filed
FROM read_filing_index f JOIN registry g ON g.cik_str = f.cik
WHERE f.form = '10-K'
