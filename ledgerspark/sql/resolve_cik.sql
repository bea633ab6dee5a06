-- needs: stock_requests, registry_first_match
SELECT r.request, m.cik_str AS cik
FROM stock_requests r LEFT JOIN registry_first_match m ON m.ticker = upper(r.request)
