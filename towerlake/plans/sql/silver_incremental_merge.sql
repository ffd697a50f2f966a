WITH raw AS (FROM bronze_rows), {{gate_steps}},
incoming AS (
    SELECT * FROM admitted
    QUALIFY row_number() OVER (
        PARTITION BY tower_id, region, unix_timestamp
        ORDER BY (_run_date, data_volume_mb, signal_strength, _source_file) DESC
    ) = 1
)
SELECT tower_id, region, unix_timestamp,
    coalesce(i.signal_strength, s.signal_strength) AS signal_strength,
    coalesce(i.data_volume_mb, s.data_volume_mb) AS data_volume_mb,
    coalesce(i.event_date, s.event_date) AS event_date,
    coalesce(i._source_file, s._source_file) AS _source_file,
    CASE WHEN i.event_date IS NULL THEN 'kept' WHEN s.event_date IS NULL THEN 'inserted' ELSE 'replaced' END
        AS merge_action
FROM silver_rows s FULL JOIN incoming i USING (tower_id, region, unix_timestamp)
