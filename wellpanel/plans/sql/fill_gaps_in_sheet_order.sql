WITH carried AS (
    SELECT coalesce(COLUMNS(*), lag(COLUMNS(*) IGNORE NULLS) OVER sheet, lead(COLUMNS(*) IGNORE NULLS) OVER sheet)
    FROM reading_labels
    WINDOW sheet AS (ORDER BY row_id)
), interpolated AS (
    SELECT * FROM sheet_order_values PIVOT (max(value) FOR measure IN (
    depth_md, depth_tvd, bubble_point_pressure, porosity_percent, permeability_md, net_pay_thickness_ft,
    reservoir_pressure_initial, bottomhole_pressure_psi, choke_size_percent, wellhead_temperature_c, pump_frequency_hz,
    motor_current_a, vibration_mm_s, chemical_rate_l_hr, oil_rate_bopd, gas_rate_mscf_day, water_rate_bwpd))
)
SELECT * FROM carried JOIN interpolated USING (row_id)
