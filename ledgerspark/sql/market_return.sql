-- needs: log_returns
SELECT symbol, avg(log_return) AS market_return, count(log_return) AS n_returns
FROM log_returns WHERE starts_with(symbol, '^') GROUP BY symbol
