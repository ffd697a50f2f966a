-- Types the rows of `raw` as tower, seconds, signal and volume, and names the rules each breaks.
SELECT *, concat_ws(',',
    CASE WHEN tower_id IS NOT NULL AND tower IS NULL THEN 'tower_id_not_castable' END,
    CASE WHEN tower_id IS NULL THEN 'tower_id_null' END,
    CASE WHEN coalesce(trim(region, ' '), '') = '' THEN 'region_null' END,
    CASE WHEN seconds IS NULL THEN 'timestamp_invalid' END,
    CASE WHEN signal IS NULL THEN 'signal_strength_null' END,
    CASE WHEN signal NOT BETWEEN -120 AND -30 THEN 'signal_strength_out_of_range' END,
    CASE WHEN volume IS NULL OR isnan(volume) OR volume = 'inf'::DOUBLE THEN 'data_volume_null' END,
    CASE WHEN volume < 0 THEN 'data_volume_negative' END) AS reason
FROM (
    SELECT *,
        try_cast(regexp_extract(tower_id, {{integer_pattern}}, 1) AS INT) AS tower,
        try_cast(regexp_extract("timestamp", {{integer_pattern}}, 1) AS BIGINT) AS any_seconds,
        CASE WHEN any_seconds BETWEEN -62135596800 AND 253402300799 THEN any_seconds END AS seconds,
        try_cast(regexp_extract(signal_strength, {{number_pattern}}, 1) AS DOUBLE) AS signal,
        try_cast(regexp_extract(data_volume_mb, {{number_pattern}}, 1) AS DOUBLE) AS volume,
        DATE '1970-01-01' + floor(seconds / 86400)::INT AS event_date,
        (floor(seconds / 3600) - 24 * floor(seconds / 86400))::INT AS event_hour
    FROM raw
)
