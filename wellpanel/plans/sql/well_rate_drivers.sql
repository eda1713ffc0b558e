SELECT x.well_id, x.measure AS target, y.measure AS feature, count(x.value + y.value) AS n,
       nullif(corr(x.value, y.value), 'NaN') AS pearson_r
FROM measure_values x JOIN measure_values y USING (row_id)
WHERE x.well_id IS NOT NULL
  AND x.measure IN ('oil_rate_bopd', 'gas_rate_mscf_day', 'water_rate_bwpd')
  AND y.measure IN ('reservoir_pressure_initial', 'bottomhole_pressure_psi', 'choke_size_percent', 'wellhead_temperature_c',
                    'pump_frequency_hz', 'motor_current_a', 'vibration_mm_s', 'chemical_rate_l_hr')
GROUP BY ALL
