-- needs: read_prices, resolve_benchmark, resolve_cik, read_filing_index, stock_trading_days
SELECT *, stock_return - beta * market_return AS abnormal_return
FROM (
  SELECT f.ticker, f.cik, f.accession, f.filed, s.day AS start_date, e.day AS end_date,
         ln(e.stock / s.stock) AS stock_return, ln(e.market / s.market) AS market_return,
         (SELECT CASE WHEN var_samp(r.r_market) <> 0 THEN covar_samp(r.r_stock, r.r_market) / var_samp(r.r_market) END
          FROM stock_trading_days r WHERE r.ticker = f.ticker AND r.n BETWEEN s.n - 249 AND s.n) AS beta,
         (SELECT count(r.r_stock + r.r_market)
          FROM stock_trading_days r WHERE r.ticker = f.ticker AND r.n BETWEEN s.n - 249 AND s.n) AS n_returns
  FROM (SELECT b.request AS ticker, i.cik, i.accession, i.filed,
               (SELECT max(d.n) FROM stock_trading_days d WHERE d.ticker = b.request AND d.day < i.filed) AS n
        FROM resolve_benchmark b JOIN resolve_cik c USING (request) JOIN read_filing_index i ON i.cik = c.cik
        WHERE b.benchmark IS NOT NULL AND i.form = '10-K') f
  JOIN stock_trading_days s ON s.ticker = f.ticker AND s.n = f.n
  JOIN stock_trading_days e ON e.ticker = f.ticker AND e.n = f.n + 5)
