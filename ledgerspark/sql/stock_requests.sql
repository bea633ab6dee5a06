-- needs:
SELECT DISTINCT symbol AS request FROM price_bars WHERE NOT starts_with(symbol, '^')
