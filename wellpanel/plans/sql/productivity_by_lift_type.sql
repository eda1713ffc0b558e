WITH flowing AS (
    SELECT well_id, oil_rate_bopd / (reservoir_pressure_initial - bottomhole_pressure_psi) AS productivity
    FROM finite_measures
    WHERE oil_rate_bopd IS NOT NULL AND reservoir_pressure_initial > bottomhole_pressure_psi
)
SELECT lift_type, completion_type, count(*) AS n, count(DISTINCT well_id) AS n_wells, avg(productivity) AS mean,
       stddev_samp(productivity) AS std, quantile_cont(productivity, 0.25) AS q25, quantile_cont(productivity, 0.5) AS q50,
       quantile_cont(productivity, 0.75) AS q75
FROM flowing JOIN well_properties USING (well_id)
WHERE lift_type IS NOT NULL AND completion_type IS NOT NULL
GROUP BY lift_type, completion_type
