SELECT row_id, well_id, ts, reservoir_pressure_initial * 0.00689476 AS reservoir_pressure_initial_mpa,
       bottomhole_pressure_psi * 0.00689476 AS bottomhole_pressure_mpa, permeability_md * 9.86923e-16 AS permeability_m2,
       net_pay_thickness_ft * 0.3048 AS net_pay_thickness_m, bubble_point_pressure * 0.00689476 AS bubble_point_pressure_mpa,
       porosity_percent * 0.01 AS porosity_fraction, choke_size_percent * 0.01 AS choke_size_fraction,
       oil_rate_bopd * 0.158987 AS oil_rate_m3_day, gas_rate_mscf_day * 0.00032774 AS gas_rate_m3_s,
       water_rate_bwpd * 0.158987 AS water_rate_m3_day, wellhead_temperature_c + 273.15 AS wellhead_temperature_k
FROM finite_measures
