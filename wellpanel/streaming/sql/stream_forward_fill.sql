WITH filled AS (
    SELECT row_id, well_id, ts, measure, value AS own,
           if(well_id IS NULL, value, last_value(value IGNORE NULLS) OVER (PARTITION BY well_id, measure ORDER BY row_id)) AS given
    FROM measure_values
    WHERE measure IN ('reservoir_pressure_initial', 'bottomhole_pressure_psi', 'oil_rate_bopd', 'gas_rate_mscf_day', 'water_rate_bwpd')
)
SELECT row_id, well_id, ts,
       max(given) FILTER (measure = 'reservoir_pressure_initial') AS reservoir_pressure_initial,
       max(given) FILTER (measure = 'bottomhole_pressure_psi') AS bottomhole_pressure_psi,
       max(given) FILTER (measure = 'oil_rate_bopd') AS oil_rate_bopd,
       max(given) FILTER (measure = 'gas_rate_mscf_day') AS gas_rate_mscf_day,
       max(given) FILTER (measure = 'water_rate_bwpd') AS water_rate_bwpd,
       (count(given) - count(own))::INT AS n_filled
FROM filled
GROUP BY row_id, well_id, ts
