SELECT x.measure AS feature_x, y.measure AS feature_y, count(x.value + y.value) AS n,
       nullif(corr(x.value, y.value), 'NaN') AS pearson_r
FROM measure_and_flag_values x JOIN measure_and_flag_values y USING (row_id)
GROUP BY ALL
