-- needs: lookback_window
SELECT symbol, CAST(date_trunc('month', price_date) AS DATE) AS period_start, price_date, adj_close
FROM lookback_window WHERE adj_close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('month', price_date) ORDER BY price_date DESC) = 1
