-- needs: macro_latest_vintage
SELECT series_id, obs_date, value, realtime_start FROM macro_latest_vintage
