SELECT upload_id, row_no, well_id, ts, oil_rate_bopd, gas_rate_mscf_day, water_rate_bwpd
FROM typed_sheet_rows
WHERE upload_id = (SELECT upload_id FROM checked_files WHERE accepted ORDER BY received_at DESC, upload_id DESC LIMIT 1)
