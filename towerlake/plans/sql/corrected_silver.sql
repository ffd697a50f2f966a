-- The stored measurements after the newest usable correction of each key.
WITH winners AS (
    SELECT * REPLACE (trim(region, ' ') AS region)
    FROM late_corrections
    WHERE tower_id IS NOT NULL AND trim(region, ' ') <> ''
      AND unix_timestamp BETWEEN -62135596800 AND 253402300799
      AND isfinite(signal_strength) AND signal_strength BETWEEN -120 AND -30
      AND isfinite(data_volume_mb) AND data_volume_mb >= 0
    QUALIFY row_number() OVER (
        PARTITION BY tower_id, trim(region, ' '), unix_timestamp ORDER BY received_at DESC, correction_id DESC
    ) = 1
)
SELECT tower_id, region, unix_timestamp,
    coalesce(w.signal_strength, s.signal_strength) AS signal_strength,
    coalesce(w.data_volume_mb, s.data_volume_mb) AS data_volume_mb,
    coalesce(s.is_volume_anomaly, false) AS is_volume_anomaly,
    DATE '1970-01-01' + floor(unix_timestamp / 86400)::INT AS event_date,
    w.correction_id, w.received_at, s.data_volume_mb AS original_volume_mb
FROM silver_rows s FULL JOIN winners w USING (tower_id, region, unix_timestamp)
