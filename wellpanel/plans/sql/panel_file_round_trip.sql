SELECT l.* REPLACE (nullif(l.well_id, '') AS well_id, nullif(region_name, '') AS region_name,
                    nullif(field_name, '') AS field_name, nullif(completion_type, '') AS completion_type,
                    nullif(lift_type, '') AS lift_type, nullif(shift, '') AS shift),
       m.* EXCLUDE (row_id, well_id, ts)
FROM reading_labels l JOIN finite_measures m ON l.row_id = m.row_id
