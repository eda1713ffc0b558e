WITH complete AS (
    FROM reservoir_values QUALIFY count(value) OVER (PARTITION BY row_id) = 10
)
SELECT field_name, y.measure AS target, x.measure AS feature, count(*) AS n, nullif(corr(x.value, y.value), 'NaN') AS pearson_r
FROM complete x JOIN complete y USING (row_id) JOIN reading_labels USING (row_id)
WHERE y.is_rate AND NOT x.is_rate AND field_name IS NOT NULL
GROUP BY ALL
