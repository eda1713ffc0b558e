SELECT well_id, measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, max(value) AS max_value
FROM measure_values
WHERE well_id IS NOT NULL AND value IS NOT NULL AND measure IN ('oil_rate_bopd', 'gas_rate_mscf_day', 'water_rate_bwpd')
GROUP BY well_id, measure
