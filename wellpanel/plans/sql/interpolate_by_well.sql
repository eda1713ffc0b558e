WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY well_id, measure ORDER BY ts NULLS LAST, row_id) AS i FROM measure_values
), neighbours AS (
    SELECT *, last_value(value IGNORE NULLS) OVER up AS a, max(i) FILTER (value IS NOT NULL) OVER up AS ia,
              last_value(value IGNORE NULLS) OVER down AS b, min(i) FILTER (value IS NOT NULL) OVER down AS ib
    FROM numbered
    WINDOW up AS (PARTITION BY well_id, measure ORDER BY i), down AS (PARTITION BY well_id, measure ORDER BY i DESC)
), filled AS (
    SELECT row_id, well_id, ts, measure,
           if(well_id IS NULL, value, coalesce(value, a + (b - a) * (i - ia) / (ib - ia), a, b)) AS value
    FROM neighbours
)
SELECT * FROM filled PIVOT (max(value) FOR measure IN (
    depth_md, depth_tvd, bubble_point_pressure, porosity_percent, permeability_md, net_pay_thickness_ft,
    reservoir_pressure_initial, bottomhole_pressure_psi, choke_size_percent, wellhead_temperature_c, pump_frequency_hz,
    motor_current_a, vibration_mm_s, chemical_rate_l_hr, oil_rate_bopd, gas_rate_mscf_day, water_rate_bwpd))
