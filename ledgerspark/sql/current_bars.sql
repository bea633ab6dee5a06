-- needs:
SELECT symbol, price_date, close, adj_close, loaded_at FROM price_bars
QUALIFY row_number() OVER (PARTITION BY symbol, price_date
                           ORDER BY loaded_at DESC, adj_close DESC NULLS LAST) = 1
