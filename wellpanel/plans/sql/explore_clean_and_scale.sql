WITH limits AS (
    SELECT measure, min(value) AS low, max(value) AS high, count(DISTINCT value) = count(*) AS is_unique
    FROM explored_values GROUP BY measure
), scaled AS (
    SELECT row_id, measure,
           CASE WHEN is_unique OR measure IN ('depth_md', 'depth_tvd', 'bubble_point_pressure', 'porosity_percent') THEN value
                WHEN low = high THEN 0 ELSE (value - low) / (high - low) END AS value
    FROM explored_values JOIN limits USING (measure)
)
SELECT * FROM scaled PIVOT (max(value) FOR measure IN (
    depth_md, depth_tvd, bubble_point_pressure, porosity_percent, permeability_md, net_pay_thickness_ft,
    reservoir_pressure_initial, bottomhole_pressure_psi, choke_size_percent, wellhead_temperature_c, pump_frequency_hz,
    motor_current_a, vibration_mm_s, chemical_rate_l_hr, oil_rate_bopd, gas_rate_mscf_day, water_rate_bwpd))
