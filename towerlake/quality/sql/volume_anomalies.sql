WITH raw AS (FROM bronze_rows), {{gate_steps}}
SELECT _run_date, tower AS tower_id, region, seconds AS unix_timestamp, volume AS data_volume_mb, z_score
FROM valid
WHERE flag
