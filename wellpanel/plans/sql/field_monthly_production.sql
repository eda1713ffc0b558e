WITH well_days AS (
    SELECT well_id, ts::DATE AS on_date, coalesce(avg(oil_rate_bopd), 0) AS oil, coalesce(avg(gas_rate_mscf_day), 0) AS gas,
           coalesce(avg(water_rate_bwpd), 0) AS water
    FROM finite_measures
    WHERE well_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT field_name, date_trunc('month', on_date)::DATE AS month_start, count(DISTINCT well_id) AS n_wells, count(*) AS well_days,
       sum(oil) AS oil_bbl, sum(gas) AS gas_mscf, sum(water) AS water_bbl,
       100 * water_bbl / nullif(oil_bbl + water_bbl, 0) AS water_cut_percent
FROM well_days LEFT JOIN well_properties USING (well_id)
GROUP BY field_name, month_start
