-- needs: list_sheets
SELECT path, statement, sheet_idx, sheet_name
FROM (
  SELECT s.path, p.statement, s.sheet_idx, s.sheet_name,
         row_number() OVER (PARTITION BY s.path, p.statement ORDER BY s.sheet_idx DESC) AS rn
  FROM list_sheets s
  JOIN (VALUES ('income', '^.*.Inco*.$'), ('balance', '^.*.Balance*.$'), ('cash flow', '^.*.Cash*.$'))
       p(statement, pattern) ON regexp_full_match(s.sheet_name, p.pattern)
)
WHERE rn = 1
