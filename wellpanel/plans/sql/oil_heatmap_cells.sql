WITH complete AS (
    SELECT row_id, measure, if(count(value) OVER (PARTITION BY row_id) = 8, value, NULL) AS value,
           list_position(['reservoir_pressure_initial', 'bottomhole_pressure_psi', 'permeability_md', 'net_pay_thickness_ft',
                          'bubble_point_pressure', 'porosity_percent', 'oil_rate_bopd', 'choke_size_percent'], measure) AS place
    FROM reservoir_values
    WHERE place IS NOT NULL
)
SELECT x.place AS grid_row, y.place AS grid_column, x.measure AS row_feature, y.measure AS column_feature,
       nullif(corr(x.value, y.value), 'NaN') AS pearson_r
FROM complete x JOIN complete y ON x.row_id = y.row_id AND x.place > y.place
GROUP BY ALL
