-- needs: current_bars, price_events_counted
SELECT b.symbol, b.price_date, b.close,
       b.close * coalesce((SELECT product(f.factor) FROM (
           SELECT d.symbol, d.ex_date, 1 - d.amount / coalesce((
                      SELECT product(s.amount) FROM price_events_counted s
                      WHERE s.kind = 'split' AND s.symbol = d.symbol AND s.ex_date > d.ex_date), 1)
                  / (SELECT max_by(c.close, c.price_date) FROM current_bars c
                     WHERE c.symbol = d.symbol AND c.price_date < d.ex_date AND c.close > 0) AS factor
           FROM price_events_counted d WHERE d.kind = 'dividend') f
         WHERE f.symbol = b.symbol AND f.ex_date > b.price_date AND f.factor > 0), 1) AS adjusted_close
FROM current_bars b
