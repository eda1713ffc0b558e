-- Table expressions that the other statements share.
WITH
finite_measures AS (
    SELECT row_id, well_id, ts, list_filter([COLUMNS(* EXCLUDE (row_id, well_id, ts))], lambda v: isfinite(v))[1]
    FROM (SELECT * EXCLUDE (region_name, field_name, completion_type, lift_type, shift, maintenance_event, shutdown_flag)
          FROM well_readings)
),
measure_values AS (
    SELECT * FROM finite_measures UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_id, well_id, ts))))
),
reading_labels AS (
    SELECT row_id, well_id, ts, region_name, field_name, completion_type, lift_type, shift, maintenance_event, shutdown_flag
    FROM well_readings
),
measure_and_flag_values AS (
    SELECT row_id, measure, value FROM measure_values
    UNION ALL SELECT row_id, 'maintenance_event', (maintenance_event IS TRUE)::DOUBLE FROM well_readings
    UNION ALL SELECT row_id, 'shutdown_flag', (shutdown_flag IS TRUE)::DOUBLE FROM well_readings
),
reservoir_values AS (
    SELECT row_id, measure, value, measure IN ('oil_rate_bopd', 'gas_rate_mscf_day', 'water_rate_bwpd') AS is_rate
    FROM measure_values
    WHERE is_rate OR measure IN ('reservoir_pressure_initial', 'bottomhole_pressure_psi', 'permeability_md',
                                 'net_pay_thickness_ft', 'bubble_point_pressure', 'porosity_percent', 'choke_size_percent')
),
sheet_order_values AS (
    SELECT row_id, measure, coalesce(value, a + (b - a) * (i - ia) / (ib - ia), a, b) AS value
    FROM (SELECT *, last_value(value IGNORE NULLS) OVER up AS a, max(i) FILTER (value IS NOT NULL) OVER up AS ia,
                    last_value(value IGNORE NULLS) OVER down AS b, min(i) FILTER (value IS NOT NULL) OVER down AS ib
          FROM (SELECT row_id, measure, value, row_number() OVER (PARTITION BY measure ORDER BY row_id) AS i
                FROM measure_values)
          WINDOW up AS (PARTITION BY measure ORDER BY i), down AS (PARTITION BY measure ORDER BY i DESC))
),
explored_values AS (
    SELECT row_id, measure, if(abs(value - avg(value) OVER m) > 3 * stddev_samp(value) OVER m
                               AND min(value) OVER m < max(value) OVER m, avg(value) OVER m, value) AS value
    FROM sheet_order_values
    WINDOW m AS (PARTITION BY measure)
),
finite_forecasts AS (
    SELECT forecast_id, model_name, well_id, ts, list_filter([COLUMNS('_rate_')], lambda v: isfinite(v))[1]
    FROM saved_forecasts
),
forecast_pairs AS (
    SELECT forecast_id, model_name, well_id, ts,
           unnest(['oil_rate_bopd', 'gas_rate_mscf_day', 'water_rate_bwpd']) AS target,
           unnest([oil_rate_bopd, gas_rate_mscf_day, water_rate_bwpd]) AS actual,
           unnest([pred_oil_rate_bopd, pred_gas_rate_mscf_day, pred_water_rate_bwpd]) AS predicted
    FROM finite_forecasts
),
forecast_misses AS (
    SELECT *, actual - predicted AS e FROM forecast_pairs WHERE actual - predicted IS NOT NULL
),
forecast_alerts AS (
    SELECT *, CASE WHEN pred_water_rate_bwpd > 5000 THEN 'high_water'
                   WHEN pred_gas_rate_mscf_day < 200 THEN 'low_gas' ELSE 'normal' END AS alert
    FROM finite_forecasts
),
complete_plans AS (
    SELECT * FROM decline_params WHERE isfinite(COLUMNS(* EXCLUDE well_id))
),
backdated_rows AS (
    WITH steps AS (
        SELECT well_id, ts, row_number() OVER (PARTITION BY well_id ORDER BY ts) - 1 AS i
        FROM (SELECT well_id, unnest(generate_series(TIMESTAMP '2018-01-01', min(ts) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS ts
              FROM well_readings WHERE well_id IS NOT NULL GROUP BY well_id)
    ), pressures AS (
        SELECT *, if(p0 IS NULL, NULL, greatest(p0 * exp(-decline_rate * i), 1000)) AS p, p * pwf_ratio AS pwf
        FROM steps LEFT JOIN complete_plans USING (well_id)
    )
    SELECT row_id, well_id, ts, false AS backfilled, reservoir_pressure_initial, bottomhole_pressure_psi,
           oil_rate_bopd, gas_rate_mscf_day, water_rate_bwpd
    FROM finite_measures
    UNION ALL
    SELECT NULL, well_id, ts, true, p AS reservoir_pressure_initial, pwf AS bottomhole_pressure_psi,
           if(p IS NULL, NULL,
              round_even(greatest(q0 * (p - pwf) / greatest(max(p) OVER well - max(pwf) OVER well, 1), 100), 0)) AS oil_rate_bopd,
           round_even(oil_rate_bopd * gor / 1000, 0) AS gas_rate_mscf_day,
           round_even(water_start + i * (water_end - water_start) / greatest(count(*) OVER well - 1, 1), 0) AS water_rate_bwpd
    FROM pressures
    WINDOW well AS (PARTITION BY well_id)
),
checked_files AS (
    SELECT * REPLACE (coalesce(header_cells, []) AS header_cells),
           coalesce(ends_with(file_name, '.xlsx') OR ends_with(file_name, '.xls'), false) AS accepted,
           if(accepted, strftime(received_at, '%Y%m%d_%H%M%S_') || file_name, NULL) AS stored_name
    FROM upload_files
),
sheet_rows AS (
    SELECT * FROM (SELECT DISTINCT * FROM upload_rows) JOIN checked_files USING (upload_id)
),
sheet_headers AS (
    SELECT upload_id, column_no, header_text, coalesce(list_position(header_cells, header_text) < column_no
                                                       AND header_text IS NOT NULL, false) AS is_repeat
    FROM (SELECT *, unnest(header_cells) AS header_text, generate_subscripts(header_cells, 1)::INT AS column_no
          FROM checked_files)
),
sheet_cells AS (
    SELECT upload_id, row_no, column_no, header_text, is_repeat, nullif(cells[column_no], '') AS as_text,
           nullif(trim(as_text, ' '), '') AS trimmed,
           if(regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trimmed AS DOUBLE)), TRY_CAST(trimmed AS DOUBLE), NULL) AS as_number,
           if(regexp_full_match(trimmed, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
              AND trimmed >= '0001', TRY_CAST(trimmed AS TIMESTAMP), NULL) AS as_time
    FROM sheet_rows JOIN sheet_headers USING (upload_id)
),
typed_sheet_rows AS (
    SELECT upload_id, row_no, received_at,
           max(as_text) FILTER (header_text = 'well_id') AS well_id,
           max(as_time) FILTER (header_text = 'timestamp') AS ts,
           max(as_text) FILTER (header_text = 'lift_type') AS lift_type,
           (count(*) FILTER (header_text = 'maintenance_event' AND lower(trimmed) IN ('1', 'true')))::INT AS maintenance_event,
           (count(*) FILTER (header_text = 'shutdown_flag' AND lower(trimmed) IN ('1', 'true')))::INT AS shutdown_flag,
           max(as_number) FILTER (header_text = 'oil_rate_bopd (BOPD)') AS oil_rate_bopd,
           max(as_number) FILTER (header_text = 'gas_rate_mscf_day (MSCF/day)') AS gas_rate_mscf_day,
           max(as_number) FILTER (header_text = 'water_rate_bwpd (BWPD)') AS water_rate_bwpd
    FROM sheet_rows LEFT JOIN (FROM sheet_cells WHERE NOT is_repeat) USING (upload_id, row_no)
    WHERE accepted
    GROUP BY upload_id, row_no, received_at
)
