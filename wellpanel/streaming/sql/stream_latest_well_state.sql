SELECT well_id, count(*) AS n_readings, max(ts) AS latest_ts,
       arg_max(COLUMNS('^(reservoir|bottomhole|choke|oil|gas|water)_'), (ts, row_id))
FROM finite_measures
WHERE well_id IS NOT NULL AND ts IS NOT NULL
GROUP BY well_id
