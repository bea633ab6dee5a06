-- needs: stock_requests, registry_first_match
SELECT r.request, m.exchange AS benchmark
FROM stock_requests r LEFT JOIN registry_first_match m ON m.ticker = upper(r.request)
