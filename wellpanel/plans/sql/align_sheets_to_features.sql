WITH features AS (
    SELECT upload_id, row_no, split_part(header_text, ' ', 1) AS feature, as_number
    FROM sheet_cells
    WHERE NOT is_repeat AND header_text IN (
        'reservoir_pressure_initial (psi)', 'bottomhole_pressure_psi (psi)', 'permeability_md (mD)',
        'net_pay_thickness_ft (ft)', 'bubble_point_pressure (psi)', 'porosity_percent (%)', 'choke_size_percent (%)')
)
SELECT upload_id, row_no,
       coalesce(max(as_number) FILTER (feature = 'reservoir_pressure_initial'), 0) AS reservoir_pressure_initial,
       coalesce(max(as_number) FILTER (feature = 'bottomhole_pressure_psi'), 0) AS bottomhole_pressure_psi,
       coalesce(max(as_number) FILTER (feature = 'permeability_md'), 0) AS permeability_md,
       coalesce(max(as_number) FILTER (feature = 'net_pay_thickness_ft'), 0) AS net_pay_thickness_ft,
       coalesce(max(as_number) FILTER (feature = 'bubble_point_pressure'), 0) AS bubble_point_pressure,
       coalesce(max(as_number) FILTER (feature = 'porosity_percent'), 0) AS porosity_percent,
       coalesce(max(as_number) FILTER (feature = 'choke_size_percent'), 0) AS choke_size_percent,
       (7 - count(feature))::INT AS n_absent, (count(feature) - count(as_number))::INT AS n_unreadable
FROM sheet_rows LEFT JOIN features USING (upload_id, row_no)
GROUP BY upload_id, row_no
