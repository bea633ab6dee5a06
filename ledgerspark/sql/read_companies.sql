-- needs:
SELECT entry_pos, ticker, cik_str AS cik, exchange AS benchmark FROM registry
