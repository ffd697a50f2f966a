WITH raw AS (FROM bronze_rows), {{gate_steps}}
SELECT nullif(tower_id, '') AS tower_id, nullif(region, '') AS region, nullif("timestamp", '') AS "timestamp",
    nullif(signal_strength, '') AS signal_strength, nullif(data_volume_mb, '') AS data_volume_mb,
    _source_file, _run_date, reason AS _dq_reason
FROM checked SEMI JOIN accepted USING (_run_date)
WHERE reason <> ''
