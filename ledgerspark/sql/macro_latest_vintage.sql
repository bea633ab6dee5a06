-- needs:
SELECT series_id, obs_date, realtime_start,
       CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
FROM macro_obs
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY realtime_start DESC) = 1
