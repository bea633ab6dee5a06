-- needs: list_sheets
SELECT path, cik, accession, statement, sheet_idx, sheet_name
FROM (
  SELECT s.*, a.statement,
         row_number() OVER (PARTITION BY s.path, a.statement ORDER BY a.priority DESC, s.sheet_idx) AS rn
  FROM list_sheets s
  JOIN (VALUES
    ('income', 0, 'Consolidated_Statements_of_Inc'),
    ('income', 1, 'Consolidated Statements of Inco'),
    ('income', 2, 'CONSOLIDATED STATEMENTS OF INCO'),
    ('income', 3, 'Consolidated_Statements_of_Inco'),
    ('income', 4, 'Consolidated Statements of Oper'),
    ('income', 5, 'CONSOLIDATED STATEMENTS OF OPER'),
    ('balance', 0, 'Consolidated_Balance_Sheets'),
    ('balance', 1, 'Consolidated Balance Sheets'),
    ('balance', 2, 'CONSOLIDATED BALANCE SHEETS'),
    ('cash', 0, 'Consolidated Statements of Cas'),
    ('cash', 1, 'Consolidated_Statements_of_Cas'),
    ('cash', 2, 'Consolidated_Statements_of_Cash'),
    ('cash', 3, 'Consolidated Statements of Cash'),
    ('cash', 4, 'CONSOLIDATED STATEMENTS OF CASH')
  ) a(statement, priority, alias) ON s.sheet_name = a.alias
)
WHERE rn = 1
