WITH misses AS (
    SELECT well_id, reservoir_pressure_initial AS actual,
           actual - greatest(p0 * exp(-decline_rate * (ts::DATE - min(ts::DATE) OVER (PARTITION BY well_id))), 1000) AS e
    FROM finite_measures JOIN decline_params USING (well_id)
    WHERE ts IS NOT NULL AND reservoir_pressure_initial IS NOT NULL AND isfinite(p0) AND isfinite(decline_rate)
)
SELECT well_id, count(*) AS n, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       100 * avg(abs(e / if(actual = 0, 1, actual))) AS mape_percent
FROM misses
GROUP BY well_id
