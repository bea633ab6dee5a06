-- needs: current_bars
SELECT e.* FROM (SELECT symbol, ex_date, kind, arg_max_null(amount, loaded_at) AS amount
                 FROM price_events GROUP BY ALL) e
JOIN (SELECT symbol, max(price_date) AS last_date FROM current_bars GROUP BY symbol) l USING (symbol)
WHERE e.amount > 0 AND e.ex_date <= l.last_date
