SELECT row_id, well_id, ts, row_number() OVER (well ORDER BY ts NULLS LAST, row_id) AS well_position,
       if(well_position > count(*) OVER well - ceil(count(*) OVER well / 5), 'test', 'train') AS subset
FROM well_readings
WHERE well_id IS NOT NULL
WINDOW well AS (PARTITION BY well_id)
