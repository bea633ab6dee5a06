-- needs:
SELECT path, cik,
       regexp_extract(path, '/([0-9]{10})([0-9]{2})([0-9]{6})/', 1) || '-' ||
       regexp_extract(path, '/([0-9]{10})([0-9]{2})([0-9]{6})/', 2) || '-' ||
       regexp_extract(path, '/([0-9]{10})([0-9]{2})([0-9]{6})/', 3) AS accession,
       sheet_idx, sheet_name
FROM workbook_sheets
WHERE status = 'ok'
