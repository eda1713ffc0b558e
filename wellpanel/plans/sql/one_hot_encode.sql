WITH cells AS (
    SELECT row_id, unnest(range(6)) AS place,
           unnest([completion_type, lift_type, region_name, shift, well_id, field_name]) AS label
    FROM well_readings
), numbered AS (
    SELECT row_id, (dense_rank() OVER (ORDER BY place, coalesce(label, 'nan')) - 1)::INT AS indicator FROM cells
)
SELECT row_id, (SELECT max(indicator) + 1 FROM numbered) AS n_indicators, list(indicator ORDER BY indicator) AS hot_positions
FROM numbered
GROUP BY row_id
