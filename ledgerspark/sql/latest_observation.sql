-- needs: read_macro_series
SELECT series_id, obs_date, value FROM read_macro_series
WHERE obs_date <= DATE '2026-10-01'
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) = 1
