SELECT model_name, target, count(e) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
       100 * avg(abs(e / if(actual = 0, 1, actual))) AS mape_percent,
       CASE WHEN count(e) < 2 THEN NULL WHEN min(actual) = max(actual) THEN bool_and(e = 0)::DOUBLE
            ELSE 1 - avg(e * e) / var_pop(actual) END AS r2
FROM (SELECT DISTINCT model_name, target FROM forecast_pairs) LEFT JOIN forecast_misses USING (model_name, target)
GROUP BY model_name, target
