WITH pairs AS (
    SELECT measure AS feature, count(value + oil_rate_bopd) AS n, nullif(corr(value, oil_rate_bopd), 'NaN') AS pearson_r
    FROM measure_and_flag_values JOIN finite_measures USING (row_id)
    WHERE measure != 'oil_rate_bopd'
    GROUP BY ALL
)
SELECT feature, (row_number() OVER (ORDER BY round(abs(pearson_r), 12) DESC, feature))::INT AS strength_rank, n, pearson_r
FROM pairs
QUALIFY strength_rank <= 15
