WITH judged AS (
    SELECT *, avg(value) OVER m AS mean,
           abs(value - avg(value) OVER m) > 3 * stddev_samp(value) OVER m AND min(value) OVER m < max(value) OVER m AS is_outlier
    FROM measure_values
    WINDOW m AS (PARTITION BY measure)
), replaced AS (
    SELECT * FROM (SELECT row_id, well_id, ts, measure, if(is_outlier, mean, value) AS value FROM judged)
    PIVOT (max(value) FOR measure IN (
    depth_md, depth_tvd, bubble_point_pressure, porosity_percent, permeability_md, net_pay_thickness_ft,
    reservoir_pressure_initial, bottomhole_pressure_psi, choke_size_percent, wellhead_temperature_c, pump_frequency_hz,
    motor_current_a, vibration_mm_s, chemical_rate_l_hr, oil_rate_bopd, gas_rate_mscf_day, water_rate_bwpd))
)
SELECT *
FROM replaced JOIN (SELECT row_id, (count(*) FILTER (is_outlier))::INT AS n_replaced FROM judged GROUP BY row_id) USING (row_id)
