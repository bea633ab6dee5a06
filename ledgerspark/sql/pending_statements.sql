-- needs: classify_sheets, read_filing_index, stored_cells
SELECT k.cik, k.accession, f.form, k.statement
FROM classify_sheets k LEFT JOIN read_filing_index f ON f.cik = k.cik AND f.accession = k.accession
WHERE NOT EXISTS (
  SELECT 1 FROM stored_cells s
  WHERE s.path IN (SELECT path FROM landed_files WHERE landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
    AND s.cik = k.cik AND s.accession = k.accession AND s.statement = k.statement
    AND s.form IS NOT DISTINCT FROM f.form)
