SELECT row_id, well_id, ts, oil_rate_bopd + water_rate_bwpd AS liquid_rate_bpd,
       round_even(water_rate_bwpd / nullif(liquid_rate_bpd, 0) * 100 * 10, 0) / 10 AS water_cut_percent,
       round_even(gas_rate_mscf_day / nullif(oil_rate_bopd, 0) * 10, 0) / 10 AS gas_oil_ratio,
       round_even(reservoir_pressure_initial - bottomhole_pressure_psi, 0) AS drawdown_psi,
       coalesce(round_even(oil_rate_bopd / nullif(drawdown_psi, 0) * 100, 0) / 100, 0) AS productivity_index
FROM finite_measures
