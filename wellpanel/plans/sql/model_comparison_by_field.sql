WITH latest AS (
    FROM forecast_pairs QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY model_name, well_id, ts)
), misses AS (
    SELECT well_id, target, abs(t.actual - t.predicted) AS by_tree, abs(t.actual - s.predicted) AS by_sequence
    FROM latest t JOIN latest s USING (well_id, ts, target)
    WHERE t.model_name = 'tree' AND s.model_name = 'sequence' AND by_tree + by_sequence IS NOT NULL
)
SELECT field_name, target, count(*) AS n, avg(by_tree) AS tree_mae, avg(by_sequence) AS sequence_mae,
       count(*) FILTER (by_tree < by_sequence) AS tree_wins, count(*) FILTER (by_sequence < by_tree) AS sequence_wins
FROM misses LEFT JOIN well_properties USING (well_id)
GROUP BY field_name, target
