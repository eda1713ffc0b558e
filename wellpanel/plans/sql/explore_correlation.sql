WITH kept AS (
    FROM explored_values WHERE measure NOT IN ('depth_md', 'depth_tvd', 'bubble_point_pressure', 'porosity_percent')
)
SELECT x.measure AS feature_x, y.measure AS feature_y, nullif(corr(x.value, y.value), 'NaN') AS pearson_r
FROM kept x JOIN kept y USING (row_id)
GROUP BY ALL
