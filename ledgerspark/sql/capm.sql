-- needs: beta, market_return, risk_free_rate
SELECT b.ticker, b.benchmark, b.beta, m.market_return, r.risk_free_as_written,
       (m.market_return - r.risk_free_as_written) + b.beta * (m.market_return - r.risk_free_as_written) AS capm_as_written,
       r.risk_free_textbook,
       r.risk_free_textbook + b.beta * (exp(12 * m.market_return) - 1 - r.risk_free_textbook) AS capm_textbook
FROM beta b LEFT JOIN market_return m ON m.symbol = b.benchmark CROSS JOIN risk_free_rate r
