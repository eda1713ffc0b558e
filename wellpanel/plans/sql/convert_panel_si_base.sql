SELECT row_id, well_id, ts, depth_md * 0.3048 AS depth_md_m, depth_tvd * 0.3048 AS depth_tvd_m,
       bubble_point_pressure * 6894.76 AS bubble_point_pressure_pa, porosity_percent * 0.01 AS porosity_fraction,
       permeability_md * 9.869e-16 AS permeability_m2, net_pay_thickness_ft * 0.3048 AS net_pay_thickness_m,
       reservoir_pressure_initial * 6894.76 AS reservoir_pressure_initial_pa,
       bottomhole_pressure_psi * 6894.76 AS bottomhole_pressure_pa, choke_size_percent * 0.01 AS choke_size_fraction,
       wellhead_temperature_c + 273.15 AS wellhead_temperature_k, pump_frequency_hz, motor_current_a,
       vibration_mm_s * 0.001 AS vibration_m_s, chemical_rate_l_hr * 2.7778e-7 AS chemical_rate_m3_s,
       oil_rate_bopd * 1.84e-6 AS oil_rate_m3_s, gas_rate_mscf_day * 0.000327 AS gas_rate_m3_s,
       water_rate_bwpd * 1.84e-6 AS water_rate_m3_s
FROM finite_measures
