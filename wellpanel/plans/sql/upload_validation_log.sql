SELECT upload_id, accepted, stored_name,
       list_filter(['well_id', 'timestamp', 'oil_rate_bopd (BOPD)', 'gas_rate_mscf_day (MSCF/day)', 'water_rate_bwpd (BWPD)'],
                   lambda wanted: NOT list_contains(header_cells, wanted)) AS missing_headers,
       (SELECT count(*)::INT FROM sheet_headers h WHERE h.upload_id = f.upload_id AND is_repeat) AS repeated_headers,
       (SELECT count(*) FROM sheet_rows r WHERE r.upload_id = f.upload_id) AS n_rows,
       (SELECT count(*) FROM sheet_rows r
        WHERE r.upload_id = f.upload_id AND coalesce(len(r.cells), 0) != len(r.header_cells)) AS ragged_rows
FROM checked_files f
