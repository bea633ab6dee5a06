-- needs: closes_seen_monthly, resolve_benchmark, read_macro_series
SELECT ticker, month, benchmark, beta, n_returns, expected_return, actual_return, actual_market_return,
       expected_return - actual_return AS error
FROM (
  SELECT b.ticker, b.month, b.benchmark, b.beta, b.n_returns, r.rate + b.beta * (exp(12 * m.market_return) - 1 - r.rate) AS expected_return,
         s1.adj_close / s0.adj_close - 1 AS actual_return,
         CASE WHEN m0.adj_close > 0 AND m1.adj_close > 0 THEN m1.adj_close / m0.adj_close - 1 END AS actual_market_return
  FROM (SELECT month, ticker, any_value(benchmark) AS benchmark, count(r_stock + r_market) AS n_returns,
               CASE WHEN var_samp(r_market) <> 0 THEN covar_samp(r_stock, r_market) / var_samp(r_market) END AS beta
        FROM (SELECT month, ticker, benchmark,
                     CASE WHEN stock > 0 AND lag(stock) OVER w > 0 THEN ln(stock / lag(stock) OVER w) END AS r_stock,
                     CASE WHEN market > 0 AND lag(market) OVER w > 0 THEN ln(market / lag(market) OVER w) END AS r_market
              FROM (SELECT c.month, s.request AS ticker, s.benchmark, c.period_start,
                           max(c.adj_close) FILTER (c.symbol = s.request) AS stock,
                           max(c.adj_close) FILTER (c.symbol = s.benchmark) AS market
                    FROM resolve_benchmark s JOIN closes_seen_monthly c ON c.symbol = s.request OR c.symbol = s.benchmark
                    WHERE s.benchmark IS NOT NULL GROUP BY ALL)
              WINDOW w AS (PARTITION BY month, ticker ORDER BY period_start))
        GROUP BY month, ticker) b
  LEFT JOIN (SELECT month, symbol, avg(r) AS market_return
             FROM (SELECT month, symbol, CASE WHEN adj_close > 0 AND lag(adj_close) OVER w > 0
                                              THEN ln(adj_close / lag(adj_close) OVER w) END AS r
                   FROM closes_seen_monthly WHERE starts_with(symbol, '^')
                   WINDOW w AS (PARTITION BY month, symbol ORDER BY period_start))
             GROUP BY month, symbol) m ON m.month = b.month AND m.symbol = b.benchmark
  LEFT JOIN (SELECT c.month, arg_max_null(o.value, o.obs_date) / 100 AS rate
             FROM (SELECT DISTINCT month FROM closes_seen_monthly) c
             JOIN read_macro_series o ON o.series_id = 'TB3MS' AND o.obs_date <= last_day(c.month)
             GROUP BY c.month) r ON r.month = b.month
  JOIN closes_seen_monthly s0 ON s0.month = b.month AND s0.period_start = b.month AND s0.symbol = b.ticker
  JOIN closes_seen_monthly s1 ON s1.month = b.month + INTERVAL 12 MONTH AND s1.period_start = s1.month AND s1.symbol = b.ticker
  LEFT JOIN closes_seen_monthly m0 ON m0.month = b.month AND m0.period_start = b.month AND m0.symbol = b.benchmark
  LEFT JOIN closes_seen_monthly m1 ON m1.month = b.month + INTERVAL 12 MONTH AND m1.period_start = m1.month AND m1.symbol = b.benchmark
  WHERE s0.adj_close > 0 AND s1.adj_close > 0)
