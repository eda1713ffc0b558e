WITH counts AS (
    SELECT measure AS column_name, count(DISTINCT value) AS n_distinct FROM measure_values GROUP BY measure
    UNION ALL
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM reading_labels) UNPIVOT (n_distinct FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, n_distinct,
       column_name IN ('well_id', 'ts', 'region_name', 'field_name', 'completion_type', 'lift_type', 'shift')
           OR n_distinct = n_rows AS id_like,
       column_name IN ('ts', 'depth_md', 'depth_tvd', 'bubble_point_pressure', 'porosity_percent') AS is_meta,
       NOT (id_like OR is_meta OR column_name IN ('maintenance_event', 'shutdown_flag')) AS scalable
FROM (SELECT *, (SELECT count(*) FROM well_readings) AS n_rows FROM counts)
