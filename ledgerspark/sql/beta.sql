-- needs: align_prices
SELECT ticker, benchmark, covariance, market_variance,
       CASE WHEN market_variance = 0 THEN NULL ELSE covariance / market_variance END AS beta
FROM (SELECT ticker, any_value(benchmark) AS benchmark, covar_samp(r_stock, r_market) AS covariance,
             var_samp(r_market) AS market_variance
      FROM align_prices GROUP BY ticker)
