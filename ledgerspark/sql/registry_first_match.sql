-- needs:
SELECT ticker, cik_str, exchange FROM registry
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY entry_pos) = 1
