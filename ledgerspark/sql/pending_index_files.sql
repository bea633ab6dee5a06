-- needs:
SELECT y AS year, q AS quarter,
       printf('https://www.sec.gov/Archives/edgar/full-index/%d/QTR%d/master.idx', y, q) AS url
FROM range(2015, 2027) AS years(y), range(1, 5) AS quarters(q)
WHERE NOT EXISTS (
  SELECT 1 FROM landed_files l
  WHERE l.path IN ('data/edgar_master_index/master' || y || 'QTR' || q || '.idx',
                   'data/edgar_master_index/master' || y || 'QTR' || q || '.txt'))
