SELECT DISTINCT upload_id, row_no,
       CASE accepted WHEN true THEN 'stored' WHEN false THEN 'bad_file_type' ELSE 'unknown_upload' END AS outcome,
       stored_name, cells
FROM upload_rows LEFT JOIN checked_files USING (upload_id)
