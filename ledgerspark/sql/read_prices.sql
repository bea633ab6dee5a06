-- needs: current_bars
SELECT symbol, price_date, adj_close FROM current_bars
