SELECT row_id, well_id, ts, list(row_id) OVER earlier AS input_row_ids,
       list(reservoir_pressure_initial) OVER earlier AS pressure_window,
       list(bottomhole_pressure_psi) OVER earlier AS bottomhole_window,
       list(choke_size_percent) OVER earlier AS choke_window, oil_rate_bopd, gas_rate_mscf_day, water_rate_bwpd
FROM finite_measures
WHERE well_id IS NOT NULL
WINDOW earlier AS (PARTITION BY well_id ORDER BY ts NULLS LAST, row_id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 30
