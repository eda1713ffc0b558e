SELECT forecast_id, model_name, well_id, ts,
       CASE alert WHEN 'high_water' THEN 'High water cut detected – recommend water shutoff treatment'
                  WHEN 'low_gas' THEN 'Low gas rate – possible gas lift issue'
                  ELSE 'Operating normally' END AS recommendation
FROM forecast_alerts
