SELECT model_name, well_id, ts::DATE AS alert_date, alert, count(*) AS n_rows, min(ts) AS first_ts,
       if(alert = 'high_water', max(pred_water_rate_bwpd), min(pred_gas_rate_mscf_day)) AS worst_value, field_name
FROM forecast_alerts LEFT JOIN well_properties USING (well_id)
WHERE well_id IS NOT NULL AND ts IS NOT NULL AND alert != 'normal'
GROUP BY model_name, well_id, alert_date, alert, field_name
