WITH raw AS (FROM bronze_rows), {{gate_steps}},
per_key AS (
    SELECT event_date, region, tower_id, unix_timestamp,
        first(data_volume_mb ORDER BY _run_date DESC, data_volume_mb DESC) AS volume_before,
        first(data_volume_mb ORDER BY _run_date DESC, data_volume_mb DESC) FILTER (_run_date <> '20240320')
            AS volume_after
    FROM admitted
    GROUP BY ALL
)
SELECT event_date, region, count(*) AS rows_before, count(volume_after) AS rows_after,
    round(sum(volume_before), 2) AS volume_before_mb, coalesce(round(sum(volume_after), 2), 0) AS volume_after_mb
FROM per_key
GROUP BY ALL
