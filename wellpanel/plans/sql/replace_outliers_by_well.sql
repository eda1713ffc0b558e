SELECT row_id, measure, well_id, ts, value AS original_value, avg(value) OVER own AS replacement,
       (value - avg(value) OVER own) / stddev_samp(value) OVER own AS z_score
FROM measure_values
WHERE well_id IS NOT NULL
WINDOW own AS (PARTITION BY well_id, measure)
QUALIFY min(value) OVER own < max(value) OVER own AND abs(z_score) > 3
