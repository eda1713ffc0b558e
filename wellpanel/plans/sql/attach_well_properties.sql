WITH register AS (
    SELECT well_id, region_name, field_name, completion_type, lift_type,
           list_filter([COLUMNS('pressure|percent|_md|_ft')], lambda v: isfinite(v))[1]
    FROM well_properties
)
SELECT row_id, well_id, ts, region_name, field_name, completion_type, lift_type,
       round_even(bubble_point_pressure, 0) AS bubble_point_pressure,
       round_even(porosity_percent * 10, 0) / 10 AS porosity_percent,
       round_even(permeability_md * 10, 0) / 10 AS permeability_md,
       round_even(net_pay_thickness_ft * 10, 0) / 10 AS net_pay_thickness_ft,
       round_even(CASE WHEN choke_base_percent < 10 THEN 10 WHEN choke_base_percent > 64 THEN 64
                       ELSE choke_base_percent END * 10, 0) / 10 AS choke_size_percent
FROM (SELECT row_id, well_id, ts FROM well_readings) LEFT JOIN register USING (well_id)
