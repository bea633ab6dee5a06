-- needs: read_prices
SELECT m.month, p.symbol, CAST(date_trunc('month', p.price_date) AS DATE) AS period_start,
       arg_max(p.adj_close, p.price_date) AS adj_close
FROM (SELECT DISTINCT CAST(date_trunc('month', price_date) AS DATE) AS month FROM read_prices) m
JOIN read_prices p ON p.price_date BETWEEN last_day(m.month) - INTERVAL 60 MONTH AND last_day(m.month)
WHERE p.adj_close IS NOT NULL GROUP BY ALL
