SELECT upload_id, column_no, h.header_text, h.is_repeat, count(trimmed) AS n_values, count(as_number) AS n_numbers,
       CASE count(trimmed) WHEN 0 THEN 'empty'
                           WHEN count(as_number) THEN 'number'
                           WHEN count(*) FILTER (lower(trimmed) IN ('true', 'false')) THEN 'boolean'
                           WHEN count(as_time) THEN 'timestamp' ELSE 'text' END AS inferred_type
FROM sheet_headers h LEFT JOIN sheet_cells USING (upload_id, column_no)
GROUP BY ALL
