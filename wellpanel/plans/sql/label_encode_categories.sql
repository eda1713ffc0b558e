SELECT row_id,
       (dense_rank() OVER (ORDER BY coalesce(COLUMNS('.*_name|.*_type|shift'), 'nan')) - 1)::INT AS '\0_code'
FROM reading_labels
