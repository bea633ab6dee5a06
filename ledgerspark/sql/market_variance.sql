-- needs: align_prices
SELECT ticker, var_samp(r_market) AS market_variance FROM align_prices GROUP BY ticker
