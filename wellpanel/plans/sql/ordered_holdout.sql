SELECT row_id, well_id, ts, row_number() OVER (ORDER BY well_id NULLS LAST, ts NULLS LAST, row_id) AS sort_position,
       if(sort_position > count(*) OVER () - ceil(count(*) OVER () / 5), 'test', 'train') AS subset
FROM well_readings
