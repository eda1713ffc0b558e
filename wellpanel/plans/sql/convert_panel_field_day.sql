SELECT row_id, well_id, ts, depth_md * 0.3048 AS depth_md_m, depth_tvd * 0.3048 AS depth_tvd_m,
       bubble_point_pressure * 6894.76 AS bubble_point_pressure_pa, porosity_percent * 0.01 AS porosity_fraction,
       permeability_md * 9.86923e-16 AS permeability_m2, net_pay_thickness_ft * 0.3048 AS net_pay_thickness_m,
       reservoir_pressure_initial * 6894.76 AS reservoir_pressure_initial_pa,
       bottomhole_pressure_psi * 6894.76 AS bottomhole_pressure_pa, choke_size_percent * 0.01 AS choke_size_fraction,
       wellhead_temperature_c, pump_frequency_hz, motor_current_a, vibration_mm_s,
       chemical_rate_l_hr * 2.77778e-7 AS chemical_rate_m3_s, oil_rate_bopd * 0.158987 AS oil_rate_m3_day,
       gas_rate_mscf_day * 28.3168 AS gas_rate_m3_day, water_rate_bwpd * 0.158987 AS water_rate_m3_day
FROM finite_measures
