WITH backwards AS (
    SELECT *
    FROM forecast_alerts
    WHERE well_id IS NOT NULL AND ts IS NOT NULL
    WINDOW from_latest AS (PARTITION BY model_name, well_id ORDER BY ts DESC, forecast_id DESC)
    QUALIFY min(alert) OVER from_latest = max(alert) OVER from_latest
)
SELECT model_name, well_id, alert, max(ts) AS latest_ts, min(ts) AS since_ts, count(*) AS streak_rows, field_name, lift_type
FROM backwards LEFT JOIN well_properties USING (well_id)
WHERE alert != 'normal'
GROUP BY ALL
