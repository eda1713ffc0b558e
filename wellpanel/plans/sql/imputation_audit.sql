WITH counted AS (
    SELECT *, count(value) OVER (PARTITION BY well_id, measure ORDER BY ts NULLS LAST, row_id) AS known_so_far,
              count(value) OVER (PARTITION BY well_id, measure) AS n_known
    FROM measure_values
    WHERE well_id IS NOT NULL
), runs AS (
    SELECT well_id, measure, n_known, known_so_far, count(*) - count(value) AS gaps FROM counted GROUP BY ALL
)
SELECT well_id, measure, n_known, sum(if(known_so_far > 0, gaps, 0))::BIGINT AS n_forward,
       sum(if(known_so_far = 0 AND n_known > 0, gaps, 0))::BIGINT AS n_backward,
       sum(if(n_known = 0, gaps, 0))::BIGINT AS n_median, max(gaps) AS longest_gap
FROM runs
GROUP BY well_id, measure, n_known
