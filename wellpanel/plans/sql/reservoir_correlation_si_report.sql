WITH complete AS (
    SELECT * FROM (FROM reservoir_values
                   UNION ALL
                   SELECT row_id, measure, value, false FROM measure_values WHERE measure = 'wellhead_temperature_c')
    QUALIFY count(value) OVER (PARTITION BY row_id) = 11
), pairs AS (
    SELECT x.measure AS target, y.measure AS feature, count(*) AS n, nullif(corr(x.value, y.value), 'NaN') AS pearson_r
    FROM complete x JOIN complete y ON x.row_id = y.row_id AND x.measure != y.measure
    WHERE x.is_rate
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY target ORDER BY round(abs(pearson_r), 12) DESC, feature))::INT AS strength_rank
FROM pairs
