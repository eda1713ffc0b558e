WITH well_days AS (
    SELECT well_id, ts::DATE AS reading_date, count(*) AS n_readings, avg(oil_rate_bopd) AS oil_bbl,
           avg(gas_rate_mscf_day) AS gas_mscf, avg(water_rate_bwpd) AS water_bbl
    FROM finite_measures
    WHERE well_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(coalesce(COLUMNS('.*_bbl|.*_mscf'), 0)) OVER (PARTITION BY well_id ORDER BY reading_date) AS 'cum_\0'
FROM well_days
