WITH panel AS (
    SELECT l.*, m.* EXCLUDE (row_id, well_id, ts) FROM reading_labels l JOIN finite_measures m ON l.row_id = m.row_id
)
SELECT row_id, well_id, ts, coalesce(COLUMNS(* EXCLUDE (row_id, well_id, ts)),
                                     lag(COLUMNS(* EXCLUDE (row_id, well_id, ts)) IGNORE NULLS) OVER well,
                                     lead(COLUMNS(* EXCLUDE (row_id, well_id, ts)) IGNORE NULLS) OVER well)
FROM panel
WHERE well_id IS NOT NULL
WINDOW well AS (PARTITION BY well_id ORDER BY ts NULLS LAST, row_id)
UNION ALL
SELECT * FROM panel WHERE well_id IS NULL
