WITH requests AS (
    SELECT DISTINCT *,
           CASE lower(rate_name) WHEN 'oil' THEN '_oil_rate_bopd_(BOPD)' WHEN 'gas' THEN '_gas_rate_mscf_day_(MSCF_day)'
                                 WHEN 'water' THEN '_water_rate_bwpd_(BWPD)' END AS suffix,
           (SELECT count(*) FROM saved_forecasts f WHERE f.model_name = r.model_name AND f.well_id = r.well_id) AS saved
    FROM chart_requests r
)
SELECT request_id,
       CASE WHEN rate_name IS NOT NULL AND suffix IS NULL THEN 'bad_target' WHEN saved = 0 THEN 'not_found' ELSE 'ok' END AS status,
       if(status = 'ok', saved, 0) AS n_points,
       if(status = 'ok', concat(if(cumulative, 'cumulative_', 'actual_vs_pred_'), well_id, suffix, '.png'), NULL) AS chart_name
FROM requests
