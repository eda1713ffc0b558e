SELECT well_id, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts::DATE)::INT AS reported_days,
       (last_ts::DATE - first_ts::DATE + 1 - reported_days)::INT AS missing_days,
       if(first_ts < '2018-01-01', 0, first_ts::DATE - DATE '2018-01-01')::INT AS backfill_days,
       ((SELECT max(ts)::DATE FROM well_readings) - last_ts::DATE)::INT AS days_silent
FROM well_readings
WHERE well_id IS NOT NULL
GROUP BY well_id
