WITH charts AS (
    SELECT DISTINCT model_name, well_id, coalesce(cumulative, false) AS cumulative FROM chart_requests WHERE rate_name IS NULL
)
SELECT forecast_id, cumulative, model_name, well_id, ts,
       if(cumulative, sum(coalesce(COLUMNS('_rate_'), 0)) OVER chart, COLUMNS('_rate_'))
FROM charts JOIN finite_forecasts USING (model_name, well_id)
WINDOW chart AS (PARTITION BY model_name, well_id, cumulative ORDER BY ts NULLS LAST, forecast_id)
