-- needs: read_macro_series, latest_observation
SELECT DATE '1983-08-01' AS base_date, l.obs_date AS latest_date,
       CASE WHEN b.value IS NULL OR b.value = 0 OR l.value IS NULL THEN NULL
            ELSE (l.value - b.value) / b.value END AS inflation
FROM (SELECT 1 AS one) o
LEFT JOIN (SELECT * FROM latest_observation WHERE series_id = 'CPIAUCSL') l ON true
LEFT JOIN (SELECT value FROM read_macro_series
           WHERE series_id = 'CPIAUCSL' AND obs_date = DATE '1983-08-01') b ON true
