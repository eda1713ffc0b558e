WITH complete AS (
    SELECT row_id, measure, if(count(value) OVER (PARTITION BY row_id) = 10, value, NULL) AS value FROM reservoir_values
), pairs AS (
    SELECT x.measure AS feature, y.measure, count(x.value) AS n, nullif(corr(x.value, y.value), 'NaN') AS pearson_r
    FROM complete x JOIN complete y USING (row_id)
    GROUP BY ALL
)
SELECT * FROM pairs PIVOT (max(pearson_r) FOR measure IN (
    reservoir_pressure_initial, bottomhole_pressure_psi, permeability_md, net_pay_thickness_ft, bubble_point_pressure,
    porosity_percent, choke_size_percent, oil_rate_bopd, gas_rate_mscf_day, water_rate_bwpd))
