WITH register AS (
    SELECT well_id, region_name, field_name, completion_type, lift_type,
           list_filter([COLUMNS('pressure|percent|_md|_ft')], lambda v: isfinite(v))[1]
    FROM well_properties
)
SELECT row_id, well_id, ts, backfilled, region_name, field_name, completion_type, lift_type, bubble_point_pressure,
       round_even(porosity_percent * 10, 0) / 10 AS porosity_percent,
       round_even(permeability_md * 10, 0) / 10 AS permeability_md,
       round_even(net_pay_thickness_ft * 10, 0) / 10 AS net_pay_thickness_ft,
       round_even(CASE WHEN choke_base_percent < 10 THEN 10 WHEN choke_base_percent > 64 THEN 64
                       ELSE choke_base_percent END * 10, 0) / 10 AS choke_size_percent,
       reservoir_pressure_initial, bottomhole_pressure_psi, oil_rate_bopd, gas_rate_mscf_day, water_rate_bwpd,
       oil_rate_bopd + water_rate_bwpd AS liquid_rate_bpd,
       round_even(water_rate_bwpd / nullif(liquid_rate_bpd, 0) * 100 * 10, 0) / 10 AS water_cut_percent,
       round_even(gas_rate_mscf_day / nullif(oil_rate_bopd, 0) * 10, 0) / 10 AS gas_oil_ratio,
       round_even(reservoir_pressure_initial - bottomhole_pressure_psi, 0) AS drawdown_psi,
       coalesce(round_even(oil_rate_bopd / nullif(drawdown_psi, 0) * 100, 0) / 100, 0) AS productivity_index
FROM backdated_rows LEFT JOIN register USING (well_id)
WHERE backfilled
UNION ALL BY NAME
SELECT row_id, well_id, ts, false AS backfilled, region_name, field_name, completion_type, lift_type,
       bubble_point_pressure, porosity_percent, permeability_md, net_pay_thickness_ft, choke_size_percent,
       reservoir_pressure_initial, bottomhole_pressure_psi, oil_rate_bopd, gas_rate_mscf_day, water_rate_bwpd
FROM reading_labels JOIN (SELECT * EXCLUDE (well_id, ts) FROM finite_measures) USING (row_id)
