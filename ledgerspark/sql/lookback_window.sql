-- needs: read_prices
SELECT symbol, price_date, adj_close FROM read_prices
WHERE price_date BETWEEN DATE '2021-10-01' AND DATE '2026-10-01'
