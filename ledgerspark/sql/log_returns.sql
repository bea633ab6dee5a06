-- needs: resample_prices
SELECT symbol, period_start,
       CASE WHEN prev > 0 AND adj_close > 0 THEN ln(adj_close / prev) END AS log_return
FROM (SELECT *, lag(adj_close) OVER (PARTITION BY symbol ORDER BY period_start) AS prev FROM resample_prices)
