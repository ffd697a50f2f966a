WITH raw AS (FROM bronze_rows)
SELECT _run_date, tower AS tower_id, region, seconds AS unix_timestamp,
    CASE WHEN isfinite(signal) THEN signal END AS signal_strength,
    CASE WHEN isfinite(volume) THEN volume END AS data_volume_mb,
    reason AS _dq_reason
FROM ({{checked_rows}})
