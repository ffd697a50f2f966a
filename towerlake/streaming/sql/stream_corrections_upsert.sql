SELECT tower_id, region, unix_timestamp, correction_id, received_at, signal_strength, data_volume_mb, original_volume_mb
FROM ({{corrected_silver}})
WHERE correction_id IS NOT NULL
