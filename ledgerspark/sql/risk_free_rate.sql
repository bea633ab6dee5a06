-- needs: latest_observation, inflation_rate
SELECT t.value AS tbill, i.inflation, 1 + t.value + i.inflation AS risk_free_as_written,
       t.value / 100 AS risk_free_textbook
FROM inflation_rate i LEFT JOIN (SELECT value FROM latest_observation WHERE series_id = 'TB3MS') t ON true
