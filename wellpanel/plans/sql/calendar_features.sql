SELECT row_id, well_id, year(ts)::INT AS ts_year, month(ts)::INT AS ts_month, day(ts)::INT AS ts_day, hour(ts)::INT AS ts_hour
FROM well_readings
