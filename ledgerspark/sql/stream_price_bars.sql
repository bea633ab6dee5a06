-- needs: current_bars
SELECT symbol, price_date, close, adj_close, loaded_at FROM current_bars
