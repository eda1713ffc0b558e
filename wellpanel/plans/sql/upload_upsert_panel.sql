WITH both_sources AS (
    SELECT false AS uploaded, row_id, well_id, ts, oil_rate_bopd, gas_rate_mscf_day, water_rate_bwpd FROM finite_measures
    UNION ALL BY NAME
    SELECT true AS uploaded, * FROM typed_sheet_rows
), aged AS (
    SELECT *, row_number() OVER (ORDER BY uploaded, received_at, upload_id, row_no, row_id) AS arrival FROM both_sources
)
SELECT well_id, ts, arg_max(COLUMNS('_rate_'), arrival),
       CASE WHEN bool_and(uploaded) THEN 'inserted' WHEN bool_or(uploaded) THEN 'updated' ELSE 'kept' END AS outcome
FROM aged
WHERE well_id != '' AND ts IS NOT NULL
GROUP BY well_id, ts
