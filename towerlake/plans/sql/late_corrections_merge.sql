SELECT * EXCLUDE (received_at, original_volume_mb),
    CASE WHEN correction_id IS NULL THEN 'kept' WHEN original_volume_mb IS NULL THEN 'inserted' ELSE 'updated' END
        AS merge_action
FROM ({{corrected_silver}})
