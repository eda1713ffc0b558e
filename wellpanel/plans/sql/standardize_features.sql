WITH scaled AS (
    SELECT row_id, measure,
           if(min(value) OVER m = max(value) OVER m, 0 * value, (value - avg(value) OVER m) / stddev_pop(value) OVER m) AS value
    FROM measure_and_flag_values
    WINDOW m AS (PARTITION BY measure)
)
SELECT * FROM scaled PIVOT (max(value) FOR measure IN (
    depth_md, depth_tvd, bubble_point_pressure, porosity_percent, permeability_md, net_pay_thickness_ft,
    reservoir_pressure_initial, bottomhole_pressure_psi, choke_size_percent, wellhead_temperature_c, pump_frequency_hz,
    motor_current_a, vibration_mm_s, chemical_rate_l_hr, maintenance_event, shutdown_flag))
