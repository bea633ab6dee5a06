-- needs: macro_latest_vintage
SELECT series_id, obs_date, value FROM macro_latest_vintage WHERE series_id IN ('CPIAUCSL', 'TB3MS')
