-- needs: read_prices, resolve_benchmark
SELECT *, ln(stock / lag(stock) OVER w) AS r_stock, ln(market / lag(market) OVER w) AS r_market
FROM (SELECT b.request AS ticker, m.price_date AS day, s.adj_close AS stock, m.adj_close AS market,
             row_number() OVER (PARTITION BY b.request ORDER BY m.price_date) AS n
      FROM resolve_benchmark b
      JOIN read_prices m ON m.symbol = b.benchmark AND m.adj_close > 0
      LEFT JOIN read_prices s ON s.symbol = b.request AND s.price_date = m.price_date AND s.adj_close > 0)
WINDOW w AS (PARTITION BY ticker ORDER BY day)
