SELECT * EXCLUDE received_at
FROM typed_sheet_rows
WHERE upload_id IN (SELECT upload_id FROM checked_files WHERE list_has_all(header_cells, ['well_id', 'timestamp']))
