WITH carried AS (
    SELECT row_id, measure,
           if(well_id IS NULL, value, coalesce(value, lag(value IGNORE NULLS) OVER well, lead(value IGNORE NULLS) OVER well)) AS value
    FROM measure_values
    WINDOW well AS (PARTITION BY well_id, measure ORDER BY ts NULLS LAST, row_id)
), filled AS (
    SELECT l.* REPLACE ((maintenance_event IS TRUE)::INT AS maintenance_event, (shutdown_flag IS TRUE)::INT AS shutdown_flag),
           measure, coalesce(value, median(value) OVER (PARTITION BY measure)) AS value
    FROM reading_labels l JOIN carried USING (row_id)
)
SELECT * FROM filled PIVOT (max(value) FOR measure IN (
    depth_md, depth_tvd, bubble_point_pressure, porosity_percent, permeability_md, net_pay_thickness_ft,
    reservoir_pressure_initial, bottomhole_pressure_psi, choke_size_percent, wellhead_temperature_c, pump_frequency_hz,
    motor_current_a, vibration_mm_s, chemical_rate_l_hr, oil_rate_bopd, gas_rate_mscf_day, water_rate_bwpd))
