-- needs: align_prices
SELECT ticker, covar_samp(r_stock, r_market) AS covariance FROM align_prices GROUP BY ticker
