WITH charts AS (
    SELECT DISTINCT model_name, well_id, coalesce(cumulative, false) AS cumulative,
           CASE lower(rate_name) WHEN 'oil' THEN 'oil_rate_bopd' WHEN 'gas' THEN 'gas_rate_mscf_day'
                                 WHEN 'water' THEN 'water_rate_bwpd' END AS target
    FROM chart_requests
)
SELECT forecast_id, target, cumulative, model_name, well_id, ts,
       if(cumulative AND f.actual IS NOT NULL, sum(f.actual) OVER chart, f.actual) AS actual,
       if(cumulative AND f.predicted IS NOT NULL, sum(f.predicted) OVER chart, f.predicted) AS predicted
FROM charts JOIN forecast_pairs f USING (model_name, well_id, target)
WINDOW chart AS (PARTITION BY model_name, well_id, target, cumulative ORDER BY ts NULLS LAST, forecast_id)
