-- Each accepted upload's measurements of its own date, one per key.
WITH raw AS ({{landed_rows}}), {{gate_steps}}
SELECT * FROM admitted
WHERE strftime(event_date, '%Y%m%d') = _run_date
QUALIFY row_number() OVER (
    PARTITION BY tower_id, region, unix_timestamp ORDER BY (data_volume_mb, signal_strength, is_volume_anomaly) DESC
) = 1
