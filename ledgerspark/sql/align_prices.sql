-- needs: resample_prices, resolve_benchmark
SELECT ticker, benchmark, period_start, stock_close, market_close,
       CASE WHEN ps > 0 AND stock_close > 0 THEN ln(stock_close / ps) END AS r_stock,
       CASE WHEN pm > 0 AND market_close > 0 THEN ln(market_close / pm) END AS r_market
FROM (
  SELECT *, lag(stock_close) OVER w AS ps, lag(market_close) OVER w AS pm
  FROM (
    SELECT coalesce(sb.ticker, mb.ticker) AS ticker, coalesce(sb.benchmark, mb.benchmark) AS benchmark,
           coalesce(sb.period_start, mb.period_start) AS period_start, sb.stock_close, mb.market_close
    FROM (SELECT s.request AS ticker, s.benchmark, r.period_start, r.adj_close AS stock_close
          FROM resolve_benchmark s JOIN resample_prices r ON r.symbol = s.request
          WHERE s.benchmark IS NOT NULL) sb
    FULL JOIN (SELECT s.request AS ticker, s.benchmark, r.period_start, r.adj_close AS market_close
               FROM resolve_benchmark s JOIN resample_prices r ON r.symbol = s.benchmark
               WHERE s.benchmark IS NOT NULL) mb
      ON sb.ticker = mb.ticker AND sb.period_start = mb.period_start
  )
  WINDOW w AS (PARTITION BY ticker ORDER BY period_start)
)
